"""Thread emails and forum posts into chat conversations by matching quoted text.

A reply's parent is the earlier message whose unquoted text covers most of the reply's outermost traceable quotation.
Following the parent links leads to the root of the conversation.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fangrid.llm.arrays import rebatch_by_text_size
from fangrid.llm.corpus import sanitize_text
from fangrid.llm.quote_levels import parse
from fangrid.operators.graph import resolve_roots
from fangrid.operators.ordered import OrderedGroups
from fangrid.operators.picking import first_per_key
from fangrid.sources.scratch import materialize, materialize_with_count

PASSAGES_TYPE = pa.list_(
    pa.struct({"hash": pa.int64(), "level": pa.int32(), "length": pa.int32()})
)

# Identifies a candidate parent (`author`) for one quote level of a message. `total` is that level's letter count.
CANDIDATE_KEY_COLUMNS = ("message_id", "level", "total", "author")

# ChatML template for one turn, filled with its role and text.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"


def link_conversations(messages: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Return `conversation_id`, 0-based `turn`, `message_id`, `parent_id`, `depth`, `role` and `text` per message.

    `messages` needs an integer `message_id`, `sent` of any orderable type, `role` and `text`; other columns are
    ignored. Quotes are stripped from the output text. A conversation takes the id of its root message. Turns are
    ordered by `sent` (nulls first), then by id, so every reply follows its parent. A parent must cover at least the
    fraction `min_overlap` of a quote level, and ties go to the latest message. If the direct parent is missing, a
    deeper quote level links the reply to an earlier ancestor.

    A message with no traceable quotation starts a conversation. Null text is treated as empty, and rows are
    deduplicated by id, keeping the earliest. Rows with a null id cannot be referenced, so they are returned with only
    `role` and `text` populated.
    """
    parsed = materialize(_parse_messages(messages))
    deduped = materialize(
        first_per_key(
            parsed.filter("message_id IS NOT NULL"), ["message_id"], parsed.columns
        )
    )
    parents = _find_parents(deduped, min_overlap)
    roots = resolve_roots(parents.toDF("node", "next")).select(
        col("node").alias("message_id"), "root", "hops"
    )

    threaded = (
        deduped.select("message_id", "sent")
        .join(parents, "message_id", "left")
        .join(roots, "message_id", "left")
    )
    threaded = threaded.withColumn("conversation_id", coalesce("root", "message_id"))
    turns = (
        OrderedGroups.of(threaded, ["conversation_id"], ["sent", "message_id"])
        .running_sum("turn", lit(1))
        .rows
    )
    linked = turns.join(
        deduped.select("message_id", "role", "text"), "message_id"
    ).select(
        "conversation_id",
        (col("turn") - 1).alias("turn"),
        "message_id",
        "parent_id",
        coalesce("hops", lit(0)).alias("depth"),
        "role",
        "text",
    )
    return linked.unionByName(
        parsed.filter("message_id IS NULL").select("role", "text"),
        allowMissingColumns=True,
    )


def format_chat_turn(
    role: Column | str, text: Column | str, turn_format: str = TURN_FORMAT
) -> Column:
    """Format one turn with a chat template.

    Concatenating the turns gives the conversation. They stay separate rows because its length is unbounded.
    """
    return format_string(
        turn_format, coalesce(role, lit(DEFAULT_ROLE)), coalesce(text, lit(""))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            unquoted_texts, passages = zip(*map(parse, batch["text"].to_pylist()))
            batch = batch.drop_columns("text").append_column(
                "text", pa.array(unquoted_texts)
            )
            yield batch.append_column("passages", pa.array(passages, PASSAGES_TYPE))

    normalized = messages.select(
        col("message_id").cast("bigint").alias("message_id"),
        "sent",
        col("role").cast("string").alias("role"),
        sanitize_text("text").alias("text"),
    )
    passages_ddl = "passages array<struct<hash: bigint, level: int, length: int>>"
    return normalized.mapInArrow(
        parse_batches, f"{normalized.schema.toDDL()}, {passages_ddl}"
    )


def _find_parents(messages: DataFrame, min_overlap: float) -> DataFrame:
    """Return the `parent_id` of each `message_id` that has a parent.

    The result is equivalent to comparing every reply with every earlier message. To avoid a pairwise join on common
    sentences, each pass processes only the sentences that could still yield a better candidate than the current best:

    1. Attribute each sentence to its latest author. This resolves quotations whose sentences all share that author.
    2. Score those authors by their full overlap with the quotation.
    3. Score all other authors of the unresolved sentences in the same way.
    """
    passages = messages.select("message_id", "sent", inline("passages"))
    written = passages.filter("level = 0").select(
        "hash", struct("sent", "message_id").alias("author")
    )
    quoted = materialize(_trace_quoted_sentences(passages))

    def select_best(candidates: DataFrame) -> DataFrame:
        eligible = candidates.filter(col("letters") / col("total") >= min_overlap)
        return first_per_key(
            eligible, ["message_id"], ["level", desc("letters"), desc("author")]
        )

    def filter_unresolved(sentences: DataFrame, best: DataFrame) -> DataFrame:
        best_keys = best.select(
            "message_id", _candidate_sort_key("letters").alias("to_beat")
        )
        eligible = sentences.filter(col("reach") / col("total") >= min_overlap).join(
            best_keys, "message_id", "left"
        )
        return eligible.filter(
            col("to_beat").isNull() | (_candidate_sort_key("reach") > col("to_beat"))
        ).drop("to_beat")

    best, sentences = (
        materialize(
            select_best(
                _sum_sentence_lengths(
                    quoted.repartition("message_id"), CANDIDATE_KEY_COLUMNS
                )
            )
        ),
        quoted,
    )
    for score_candidates in (_score_latest_authors, _score_all_authors):
        sentences, unresolved_count = materialize_with_count(
            filter_unresolved(sentences, best)
        )
        if not unresolved_count:
            break
        best = materialize(
            select_best(best.unionByName(score_candidates(sentences, quoted, written)))
        )
    return best.select("message_id", col("author.message_id").alias("parent_id"))


def _trace_quoted_sentences(passages: DataFrame) -> DataFrame:
    """Return quoted sentences written earlier, with their latest `author` and their quotation's `total` letter count.

    Within a quotation, sentences are ordered by author count. `reach` is the cumulative letter count of a sentence and
    all more common ones: an upper bound on the overlap of a message that contains no rarer sentence. `wording` is the
    combined hash of the quotation's traced sentences.
    """
    passages = passages.withColumn("is_own", col("level") == 0)
    ordered = OrderedGroups.of(passages, ["hash"], ["sent", "message_id", "is_own"])
    ordered = ordered.previous(
        "author", when(col("is_own"), struct("sent", "message_id"))
    )
    quoted = ordered.running_sum("authors", col("is_own").cast("int")).rows.filter(
        "level > 0"
    )

    quote_window = Window.partitionBy("message_id", "level")
    traced = quoted.withColumn("total", F.sum("length").over(quote_window)).filter(
        "author IS NOT NULL"
    )
    max_letters = F.sum("length").over(quote_window.orderBy(desc("authors"), "hash"))
    return traced.withColumns(
        {"reach": max_letters, "wording": bit_xor("hash").over(quote_window)}
    ).drop("is_own", "authors")


def _score_latest_authors(
    sentences: DataFrame, quoted: DataFrame, written: DataFrame
) -> DataFrame:
    """Score the latest author of each of `sentences` by its overlap with the quotation, in `letters`."""
    candidates = sentences.select(*CANDIDATE_KEY_COLUMNS).distinct()
    pairs = candidates.join(
        quoted.select("message_id", "level", "hash", "length"), ["message_id", "level"]
    )
    return _sum_sentence_lengths(
        pairs.join(written, ["author", "hash"], "semi"), CANDIDATE_KEY_COLUMNS
    )


def _score_all_authors(
    sentences: DataFrame, quoted: DataFrame, written: DataFrame
) -> DataFrame:
    """Return each quotation's best candidate among all earlier authors of its `sentences`.

    Each author is scored once per `wording`, however many replies quote it. Each reply takes the best earlier one.
    """
    quotations = sentences.select(
        "wording", "sent", "message_id", "level", "total"
    ).distinct()
    quote_sentences = quoted.join(
        quotations.select("message_id", "level"), ["message_id", "level"], "semi"
    )
    candidates = (
        sentences.select("wording", "hash")
        .distinct()
        .join(written, "hash")
        .drop("hash")
        .distinct()
    )
    pairs = candidates.join(
        quote_sentences.select("wording", "hash", "length").distinct(), "wording"
    )
    scores = _sum_sentence_lengths(
        pairs.join(written, ["author", "hash"], "semi"), ["wording", "author"]
    )

    scores = scores.select(
        "wording", "author.*", struct("letters", "author").alias("offer")
    )
    timeline = quotations.unionByName(scores, allowMissingColumns=True).withColumn(
        "is_own", isnull("level")
    )
    ordered = OrderedGroups.of(
        timeline, ["wording"], ["sent", "message_id", "is_own", "level"]
    )
    best_matches = ordered.running_max("best", "offer").rows.filter("NOT is_own")
    return best_matches.select("message_id", "level", "total", "best.*")


def _sum_sentence_lengths(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sentences.groupBy(*keys).agg(F.sum("length").alias("letters"))


def _candidate_sort_key(overlap_col: str) -> Column:
    """Build a key that ranks candidates by outermost level, largest overlap, then latest author. Higher is better."""
    return struct(
        (-col("level")).alias("outer"), col(overlap_col).alias("letters"), "author"
    )

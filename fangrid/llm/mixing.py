"""Mix sources to target weights in fixed-length blocks, using only DataFrame functions. Tokens are words here.

1. Each source gets a target: its weighted share of the mix, capped at `max_epochs` times its size.
2. Blocks are apportioned to sources by target with the Sainte-Lague method. Each source's blocks are then apportioned
   to its shards in the same way, by word count. This gives integer quotas that add up exactly.
3. Within a shard, a source's documents are concatenated in a seeded order, repeated for each epoch, and split into
   blocks. The quota is filled from the start of that stream, so no word repeats until all have been used.

Planning a mix does not shuffle any text, and a task sorts only one shard of a source, however large the source is.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from fangrid.llm.apportionment import apportion_sainte_lague
from fangrid.llm.corpus import sanitize_text
from fangrid.operators.lookup import lookup
from fangrid.operators.ordered import OrderedGroups
from fangrid.operators.picking import first_per_key
from fangrid.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit a source's shard count so that each shard holds at least this many blocks, keeping rounding error small.
MIN_BLOCKS = 1024

EPOCHS_EXPR = "sequence(0, (taken - 1) div size)"


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration. `weights` is a mapping by source name (default 0) or a list cycled over sorted sources.

    Sources are sorted by code point, nulls last. The mix has `volume` times the word count of the corpus.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 32
    shard_words: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        counts = self.max_epochs, self.block_words, self.shard_words
        if not weights or min(*weights, self.volume) < 0 or min(counts) < 1:
            raise ValueError(
                "a recipe needs weights and a volume of 0 or more, and epochs and lengths of 1 or more"
            )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Plan the mix: return each row's `doc_id`, `size`, its source's `source_size` and `target`, and words `taken`.

    Also returns `source`, `shard`, the source's `blocks` in that shard, and the columns `get_block_spans` needs. A
    capped source's shortfall is redistributed to the others by weight; if all are capped, the mix is smaller. `taken`
    includes repeats, and is a multiple of `size` for all but one document per source and shard.

    Null text has zero words, and null is treated as its own source. Duplicate rows and rows with null ids all count.
    The result is deterministic for the given rows and seed, regardless of row order. Other columns are ignored.
    """
    source = col("source").cast("string")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _shuffle_key(recipe).alias("draw"),
            source.alias("source"),
            regexp_count(sanitize_text("text"), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    # Encode the source as a non-null join key that sorts the null source last.
    doc_sizes = doc_sizes.withColumn(
        "name", coalesce(concat(lit("+"), "source"), lit("-"))
    )
    source_quotas, shard_count = _compute_source_quotas(doc_sizes, recipe)

    sharded = lookup(
        doc_sizes,
        source_quotas.select("name", "source_size", "target", "shards"),
        "name",
        "left",
    )
    shard = pmod(pmod(xxhash64("draw"), "shards") + F.hash("name"), lit(shard_count))
    sharded = sharded.withColumn("shard", shard).withColumn(
        "cell", concat_ws(":", "shard", "name")
    )
    sharded = lookup(
        sharded, _compute_shard_quotas(sharded, source_quotas), "cell", "left"
    ).fillna(0, ["blocks", "epoch_words"])

    running_window = (
        Window.partitionBy("cell")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sharded = sharded.withColumn(
        "offset", F.sum("size").over(running_window) - col("size")
    )
    word_quota = least(
        col("blocks") * recipe.block_words, col("epoch_words") * recipe.max_epochs
    )
    sharded = sharded.withColumns(
        {"words": word_quota, "lap": greatest("epoch_words", lit(1))}
    )
    words_taken = expr(
        "size * (words div lap) + greatest(0, least(size, words % lap - offset))"
    )
    detail_cols = ("source", "shard", "blocks", "epoch_words", "offset", "draw")
    return sharded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        *detail_cols,
    )


def take(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the mixed dataset: one row per sampled `document` and `epoch`, with its `shard` and selected `text`.

    `document` is a struct of the whole input row. The text is truncated after its last selected word.
    """
    mix_plan = mix(docs, recipe).filter("taken > 0")
    doc_epochs = mix_plan.select(
        "draw", "shard", "size", "taken", explode(expr(EPOCHS_EXPR)).alias("epoch")
    )
    # Deduplicate before joining: rows with equal id, source and text share a key, and `doc_epochs` covers each copy.
    keyed_docs = docs.select(
        _shuffle_key(recipe).alias("draw"), struct("*").alias("document")
    )
    keyed_docs = first_per_key(
        keyed_docs, ["draw"], [to_json(col("document").dropFields("text"))]
    ).join(doc_epochs, "draw")

    text = col("document.text")
    remaining_words = expr("taken - epoch * size")
    spaced_words = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    selected_text = when(remaining_words >= col("size"), text).otherwise(
        array_join(F.slice(spaced_words, 1, remaining_words), "")
    )
    return keyed_docs.select("document", "epoch", "shard", selected_text.alias("text"))


def get_block_spans(mix_plan: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the word range [`start`, `end`) of each `doc_id` per `shard`, `source` and selected `block`.

    `place` is the span's offset within its block. Only the last block of an exhausted source can be partial.
    """
    doc_epochs = mix_plan.filter("taken > 0").withColumn(
        "epoch", explode(expr(EPOCHS_EXPR))
    )
    spans = doc_epochs.withColumns(
        {"low": expr("epoch * epoch_words + offset"), "length": lit(recipe.block_words)}
    )
    spans = spans.withColumn("high", expr("low + least(size, taken - epoch * size)"))
    return spans.withColumn(
        "block", explode(expr("sequence(low div length, (high - 1) div length)"))
    ).selectExpr(
        "shard",
        "source",
        "block",
        "greatest(low - block * length, 0) AS place",
        "doc_id",
        "greatest(block * length - low, 0) AS start",
        "least((block + 1) * length, high) - low AS end",
    )


def _shuffle_key(recipe: Recipe) -> Column:
    """Return the seeded hash that `mix` sorts by and outputs as `draw`. Only duplicate rows share a value."""
    return xxhash64(
        lit(recipe.seed),
        "doc_id",
        col("source").cast("string"),
        col("text").cast("string"),
    )


def _with_weights(sources: DataFrame, recipe: Recipe) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        source_keys = ["-" if name is None else f"+{name}" for name in recipe.weights]
        weights = map_from_arrays(
            lit(source_keys), lit([float(weight) for weight in recipe.weights.values()])
        )
        return sources.withColumn("weight", coalesce(weights[col("name")], lit(0.0)))
    numbered = (
        OrderedGroups.of(sources, [], ["name"]).running_sum("number", lit(1)).rows
    )
    weight_cycle = lit([float(weight) for weight in recipe.weights])
    return numbered.withColumn(
        "weight", weight_cycle[(col("number") - 1) % len(recipe.weights)]
    ).drop("number")


def _compute_source_quotas(
    doc_sizes: DataFrame, recipe: Recipe
) -> tuple[DataFrame, int]:
    """Return each source's `source_size`, `target`, block quota (`seats`) and `shards`, plus the total shard count.

    Targets are min(cap, level * weight), solved by water-filling. Sources reach their caps in order of cap / weight.
    Each source gives a candidate level by assuming that exactly the preceding sources are capped. No candidate exceeds
    the true level and one equals it, so the maximum is used.
    """
    sources = _with_weights(
        doc_sizes.groupBy("name").agg(F.sum("size").alias("source_size")), recipe
    )
    cap = when(col("weight") > 0, col("source_size") * recipe.max_epochs).otherwise(0)
    sources = sources.withColumns({"cap": cap, "full_at": try_divide(cap, "weight")})
    cumulative = OrderedGroups.of(sources, [], ["full_at", "name"])
    cumulative = cumulative.running_sum("caps", "cap").running_sum("weights", "weight")
    cumulative = (
        cumulative.total("all_weights", "weight").total("all_words", "source_size").rows
    )
    remaining_words = col("all_words") * recipe.volume - col("caps") + col("cap")
    level = try_divide(
        remaining_words, col("all_weights") - col("weights") + col("weight")
    )
    sources, totals = materialize_with_metrics(
        cumulative,
        level=F.max(when(col("weight") > 0, level)),
        words=F.sum("source_size"),
        caps=F.sum("cap"),
        parties=count_if(col("cap") > 0),
    )

    target_words = min((totals["words"] or 0) * recipe.volume, totals["caps"] or 0)
    shard_count = max(1, math.ceil((totals["words"] or 0) / recipe.shard_words))
    max_source_shards = floor(col("source_size") / (MIN_BLOCKS * recipe.block_words))
    sources = sources.select(
        "name",
        "source_size",
        least("cap", col("weight") * (totals["level"] or 0.0)).alias("target"),
        least(greatest(max_source_shards, lit(1)), lit(shard_count)).alias("shards"),
    )
    block_count = round(target_words / recipe.block_words)
    apportionment_totals = {
        "house_votes": target_words,
        "house_parties": totals["parties"],
        "house_seats": block_count,
    }
    targets = sources.filter("target > 0").select("name", col("target").alias("votes"))
    quotas = apportion_sainte_lague(
        targets.withColumns(
            {name: lit(value) for name, value in apportionment_totals.items()}
        ),
        [],
        "name",
    )
    return sources.join(quotas.select("name", "seats"), "name", "left"), shard_count


def _compute_shard_quotas(sharded: DataFrame, source_quotas: DataFrame) -> DataFrame:
    """Return `epoch_words` and the quota of `blocks` for each `cell`, a (shard, source) pair."""
    cell_sizes = (
        sharded.filter("size > 0")
        .groupBy("name", "cell")
        .agg(F.sum("size").alias("votes"))
    )
    source_window = Window.partitionBy("name")
    cell_sizes = cell_sizes.withColumns(
        {
            "house_votes": F.sum("votes").over(source_window),
            "house_parties": count("*").over(source_window),
        }
    )
    apportionment_input = cell_sizes.join(
        source_quotas.select("name", coalesce("seats", lit(0)).alias("house_seats")),
        "name",
    )
    return apportion_sainte_lague(apportionment_input, ["name"], "cell").selectExpr(
        "cell", "votes AS epoch_words", "seats AS blocks"
    )

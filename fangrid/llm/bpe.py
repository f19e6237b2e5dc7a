"""Byte-level BPE that applies ranked merges to each word's bytes using Spark higher-order functions.

Distinct words in the corpus are counted, and frequent ones are encoded once and broadcast as a cache. Tasks then split
each text into words and look them up. Cache misses are encoded inline by the same merge expression, so texts and token
ids are never shuffled. Decoding looks up each id in a literal array and concatenates the token bytes.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    flatten,
    get,
    octet_length,
    transform,
    zip_with,
)

from fangrid.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    serialize_arrow,
    concat_ranges,
    rebatch_by_text_size,
    deserialize_arrow,
)
from fangrid.llm.corpus import select_id_and_text, get_most_frequent
from fangrid.llm.merge_fold import (
    MAX_WORD_BYTES,
    NO_TOKEN,
    Merger,
    bind,
    large_literal,
    with_merger,
)
from fangrid.llm.word_splitting import SPLIT_PATTERN, split_words
from fangrid.sources.scratch import materialize

MAX_CACHED_WORD_BYTES = 32
SPLIT_BYTES = 4 << 20

WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to merge rank. The rank is also the token id, and the lowest rank merges first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank < NO_TOKEN for rank in self.ranks.values()):
            raise ValueError(f"ranks must be at least 0 and below {NO_TOKEN}")

    @classmethod
    def read(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a `.tiktoken` file of base64 tokens and ranks from `folder`, by default `$TOKENIZER_DIR`."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each `text` in full and return `doc_id` and token `ids`, matching tiktoken without special tokens.

    A null or empty text has no tokens. Among pairs of equal rank the leftmost merges first. Every input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (_build_word_cache(texts, vocabulary), dict(vocabulary.ranks))
    )
    pattern = vocabulary.pattern

    def encode_from_cache(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        serialized_cache, ranks = broadcast.value
        cache = deserialize_arrow(serialized_cache)
        for batch in rebatch_by_text_size(batches, SPLIT_BYTES):
            id_runs, uncached_words = _encode_cached_words(
                split_words(batch["text"], pattern), cache, ranks
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "runs": id_runs, "gaps": uncached_words}
            )

    def encode_cache_misses(merge: Merger) -> Column:
        interleaved = zip_with(
            "runs",
            transform("gaps", merge),
            lambda cached, merged: array(cached, merged),
        )
        return flatten(array_compact(flatten(interleaved)))

    partially_encoded = texts.mapInArrow(
        encode_from_cache, "doc_id bigint, runs array<array<int>>, gaps array<string>"
    )
    return partially_encoded.select(
        "doc_id", with_merger(vocabulary.ranks, encode_cache_misses).alias("ids")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; null and unknown ids are skipped."""
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return concat_pieces(
        ids, [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
    )


def concat_pieces(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Look up each id in `pieces` and concatenate the bytes."""

    def lookup_and_concat(lookup_table: Column) -> Column:
        return array_join(
            transform(ids, lambda token_id: get(lookup_table, token_id)), ""
        ).cast("binary")

    # array_join only accepts strings. Casting between binary and string preserves the bytes.
    pieces_literal = large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    return bind(pieces_literal.cast("array<string>"), lookup_and_concat)


def _build_word_cache(texts: DataFrame, vocabulary: Vocabulary) -> list[bytes]:
    """Build the `word` to `ids` cache: single-token words first, then a bounded number of short, repeated words.

    Tasks serialize and deserialize the table, so it stays compressed on the driver and in the broadcast.
    """
    pattern = vocabulary.pattern

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SPLIT_BYTES):
            words = split_words(batch["text"], pattern).flatten()
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"part": [serialize_arrow(batch.cast(WORD_CACHE_SCHEMA))]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count bigint"
    )
    short_words = partial_counts.filter(octet_length("word") <= MAX_CACHED_WORD_BYTES)
    repeated = materialize(
        short_words.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    words = (
        get_most_frequent(repeated)
        .select("word")
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )
    # Sort for better compression. Materialize, as a shuffle would make Spark plan the rank map several times.
    words = materialize(words.sortWithinPartitions("word"))
    ids = with_merger(vocabulary.ranks, lambda merge: merge(col("word")))
    serialized = words.withColumn("ids", ids).mapInArrow(
        serialize_batches, "part binary"
    )

    utf8_tokens = [
        token
        for token in vocabulary.ranks
        if token.decode(errors="ignore").encode() == token
    ]
    tokens = pa.record_batch(
        [utf8_tokens, [[vocabulary.ranks[token]] for token in utf8_tokens]],
        schema=WORD_CACHE_SCHEMA,
    )
    return [serialize_arrow(tokens), *(row.part for row in serialized.collect())]


def _encode_cached_words(
    texts: pa.ListArray, cache: pa.Table, ranks: Mapping[bytes, int]
) -> tuple[pa.Array, pa.Array]:
    """Return each text's runs of token ids before, between and after cache misses, and the words still to encode."""
    words = texts.flatten()
    text_offsets = texts.offsets.to_numpy()
    encoded = words.dictionary_encode()
    word_indices = encoded.indices.to_numpy().astype(np.intp)
    cached_ids, starts, lengths = _lookup_token_ids(encoded.dictionary, cache, ranks)
    lengths = lengths[word_indices]
    ids = cached_ids[concat_ranges(starts[word_indices], lengths)]
    misses = np.flatnonzero(lengths == 0)

    miss_offsets = np.searchsorted(misses, text_offsets)
    runs = to_list_array(
        ids,
        lengths_to_offsets(lengths)[np.sort(np.concatenate([text_offsets, misses]))],
    )
    return to_list_array(
        runs, miss_offsets + np.arange(len(miss_offsets))
    ), to_list_array(words.take(misses), miss_offsets)


def _lookup_token_ids(
    words: pa.Array, cache: pa.Table, ranks: Mapping[bytes, int]
) -> tuple[np.ndarray, ...]:
    """Return flat token ids and each distinct word's start offset and length. Words still to encode have length 0."""
    long_words = words.filter(pc.greater(pc.binary_length(words), MAX_WORD_BYTES))
    long_ids = [
        _merge_long_word(word.encode(), ranks) for word in long_words.to_pylist()
    ]
    cache = pa.concat_tables(
        [cache, pa.table([long_words, long_ids], WORD_CACHE_SCHEMA)]
    )
    word_indices = pc.index_in(cache["word"], words)
    ids, offsets = flatten_lists(cache["ids"].filter(word_indices.is_valid()))
    starts, lengths = np.zeros((2, len(words)), np.intp)
    hits, first_entries = np.unique(
        word_indices.drop_null().to_numpy(), return_index=True
    )
    starts[hits], lengths[hits] = (
        offsets[first_entries],
        np.diff(offsets)[first_entries],
    )
    return ids, starts, lengths


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word that is too long for the Spark merge expression, applying merges in the same order.

    Tokens are kept in a linked list and candidate merges in a min-heap.
    """
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))
    previous = list(range(-1, len(word)))
    pairs = (word[i : i + 2] for i in range(len(word) - 1))
    merge_heap = [
        (ranks[pair], i, i + 1, i + 2) for i, pair in enumerate(pairs) if pair in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        adjacent_pairs = [(previous[start], start, end)] if start else []
        adjacent_pairs += [(start, end, ends[end])] if end < len(word) else []
        for candidate in adjacent_pairs:
            if (rank := ranks.get(word[candidate[0] : candidate[2]])) is not None:
                heapq.heappush(merge_heap, (rank, *candidate))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]

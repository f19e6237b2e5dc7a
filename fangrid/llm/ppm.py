"""Prediction by partial matching: a pretrained trie of byte contexts, with method C escapes and symbol exclusion.

A symbol is predicted by the longest context in which it was observed. A context with T observations of D distinct
symbols assigns probability n / (T + D) to a symbol seen n times, and escapes to the next shorter context with
probability D / (T + D). After an escape, the symbols that the longer context would have predicted are excluded from T.
The empty context backs off to a uniform distribution over the remaining symbols.

A trie entry is packed into one integer, with the symbol in the lowest byte and progressively older context bytes above
it, so masking an entry gives its ancestors. Only leaves are stored, since an internal entry's count is the sum over
its leaves. The trie is partitioned by branch, and only its top levels are broadcast to all tasks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from fangrid.llm.arrays import (
    iter_ngram_windows,
    lookup_sorted,
    lengths_to_offsets,
    find_run_starts,
    sum_by_key,
)
from fangrid.llm.scoring import count_units
from fangrid.parallel import task_slots
from fangrid.settings import SLICE_ROWS

# Sentinel bytes that never occur in UTF-8. `START` pads the context before a text and is never predicted.
START, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 255

MAX_ORDER = 5

# Sorted entries of one level of the trie, and their counts.
TrieLevel = tuple[np.ndarray, np.ndarray]


class PpmModel:
    """Byte-level PPM model trained on the `text` column, using `order` bytes of context.

    A to Z are lowercased, and an end symbol is appended to each text so that the probabilities of all texts sum to at
    most 1. Without training rows every symbol is equally likely.
    """

    def __init__(self, train_df: DataFrame, order: int = 4):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 1 and {MAX_ORDER}")
        self.order = order
        self.cutter = partial(_iter_leaves, order=order)
        self.counts = count_units(train_df, self.cutter)
        # Context bytes in the partition key. Bounds each branch and the broadcast top levels to 256**3 entries.
        self._fork = max(1, order - 2)
        entry = col("unit").bitwiseAND(_byte_mask(self._fork)).alias("entry")
        top_counts = (
            self.counts.groupBy(entry)
            .agg(F.sum("count").alias("count"), count("*").alias("leaves"))
            .toArrow()
        )
        self._size = int(top_counts["leaves"].to_numpy().sum())
        sc = train_df.sparkSession.sparkContext
        self._crown = sc.broadcast(
            (top_counts["entry"].to_numpy(), top_counts["count"].to_numpy())
        )

    def price(self, units: DataFrame) -> DataFrame:
        order = self.order
        partition_depth = self._fork
        top_counts = self._crown

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (all_batches := list(batches)):
                return
            entries, counts = (
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
            queries = np.sort(entries[counts == 0])
            leaves = (entries[counts > 0], counts[counts > 0])
            levels = [
                _build_trie_level(
                    top_counts.value if depth < partition_depth else leaves, depth
                )
                for depth in range(order + 1)
            ]
            is_known = lookup_sorted(*levels[-1], queries, 0) > 0
            yield pa.record_batch(
                {
                    "unit": queries,
                    "log10": np.log10(symbol_probabilities(levels, queries)),
                    "known": is_known,
                }
            )

        spark = units.sparkSession
        num_partitions = max(
            task_slots(spark), math.ceil(self._size / SLICE_ROWS.get(spark))
        )
        branch_key = shiftright("unit", 8).bitwiseAND(_byte_mask(partition_depth))
        partitioned = self.counts.unionByName(
            units.select("unit", lit(0).alias("count"))
        ).repartition(num_partitions, branch_key)
        return partitioned.mapInArrow(
            score_partition, "unit bigint, log10 double, known boolean"
        )


def symbol_probabilities(levels: list[TrieLevel], queries: np.ndarray) -> np.ndarray:
    """Return the probability of each queried leaf's symbol, given trie levels starting at the empty context.

    A context's symbols are a subset of its parent's, so excluding them scales the parent's other predictions by a
    common factor. This allows a top-down traversal: each context either predicts the symbol or rescales the parent's
    probability.
    """
    probabilities = np.full(len(queries), 1 / ALPHABET_SIZE)
    # The root backs off to a uniform order -1 model, with a count of 1 per symbol and no escape.
    parent_entries = np.arange(ALPHABET_SIZE)
    parent_counts = np.ones(ALPHABET_SIZE, int)
    parent_totals = np.full(ALPHABET_SIZE, ALPHABET_SIZE)
    for depth, (entries, counts) in enumerate(levels):
        starts = find_run_starts(entries >> 8)
        num_distinct = np.diff(starts, append=len(entries))
        totals = np.add.reduceat(counts, starts) + num_distinct
        parent_indices = np.searchsorted(
            parent_entries, entries & _byte_mask(max(depth, 1))
        )
        before_exclusion = parent_totals[parent_indices[starts]]
        after_exclusion = before_exclusion - np.add.reduceat(
            parent_counts[parent_indices], starts
        )
        backoff_weights = (
            num_distinct / totals * before_exclusion / np.maximum(after_exclusion, 1)
        )

        parent_entries = entries
        parent_counts = counts
        parent_totals = np.repeat(totals, num_distinct)
        query_keys = queries & _byte_mask(depth + 1)
        predicted = lookup_sorted(entries, counts / parent_totals, query_keys, 0.0)
        probabilities = np.where(
            predicted > 0,
            predicted,
            probabilities
            * lookup_sorted(
                entries[starts] >> 8, backoff_weights, query_keys >> 8, 1.0
            ),
        )
    return probabilities


def _byte_mask(byte_count: int) -> int:
    return (1 << 8 * byte_count) - 1


def _build_trie_level(deeper_level: TrieLevel, depth: int) -> TrieLevel:
    entries, counts = deeper_level
    return sum_by_key(entries & _byte_mask(depth + 1), counts)


def _iter_leaves(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf entries, each packing one symbol of the texts with its full context."""
    padded = [
        START * order + text + END
        for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    ]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    uint64_windows = np.ndarray(
        offsets[-1], ">u8", b"".join([*padded, bytes(8)]), strides=1
    )
    for starts, bounds in iter_ngram_windows(offsets, order + 1):
        yield (uint64_windows[starts] >> 8 * (7 - order)).view(np.int64), bounds

"""Score documents by summing the log probabilities of their units, for language models of any size.

A model's counts stay in a Spark table. The log probabilities of its most frequent units are broadcast and summed
during the text scan. All other units are scored by a distributed job and joined back, so the result does not depend
on how many were broadcast.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id, struct

from fangrid.llm.arrays import (
    distinct,
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    segment_sums,
    sum_by_key,
    rebatch_by_text_size,
)
from fangrid.llm.corpus import select_id_and_text, get_most_frequent, sanitize_text
from fangrid.operators.lookup import lookup
from fangrid.sources.scratch import materialize

# Tokenizes texts into 64-bit units. Yields chunks of units, with offsets that map them to their texts.
UnitTokenizer = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

# A task merges and flushes its partial counts once its buffer reaches this many entries.
MAX_BUFFERED_COUNTS = 2_000_000

TOTALS = ("units", "known", "log10")


class LanguageModel(Protocol):
    counts: DataFrame
    cutter: UnitTokenizer

    def price(self, units: DataFrame) -> DataFrame:
        """Return the `log10` probability of each distinct `unit` and whether it was seen in training (`known`)."""


def count_units(docs: DataFrame, tokenizer: UnitTokenizer) -> DataFrame:
    """Compute and materialize the `count` of each `unit` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            np.unique_counts(units)
            for batch in rebatch_by_text_size(batches)
            for units, _ in tokenizer(batch["text"])
        )
        buffer = []
        for counts in chunk_counts:
            buffer.append(counts)
            if sum(len(units) for units, _ in buffer) >= MAX_BUFFERED_COUNTS:
                yield _merge_counts(buffer)
                buffer = []
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "unit bigint, count bigint"
    )
    return materialize(
        partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))
    )


def score(docs: DataFrame, **models: LanguageModel) -> DataFrame:
    """Return `doc_id` and a struct named after each model: the `units` and `known` counts and `log10` probability.

    Null text is treated as empty. Every input row yields one output row, including duplicates and rows with a null
    id. Columns other than `doc_id` and `text` are ignored.
    """
    tokenizers = {name: model.cutter for name, model in models.items()}
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        {name: _collect_frequent_log_probs(model) for name, model in models.items()}
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sums = {
                name: _sum_log_probs(
                    batch["text"], tokenizer, broadcast_log_probs.value[name]
                )
                for name, tokenizer in tokenizers.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **sums})

    fields = (
        f"{name} struct<units: bigint, known: bigint, log10: double, rare: array<bigint>>"
        for name in models
    )
    scanned = select_id_and_text(docs).mapInArrow(
        score_batches, ", ".join(["doc_id bigint", *fields])
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))

    partial_scores = [
        scanned.select(
            "row",
            "doc_id",
            *(col(name).dropFields("rare").alias(name) for name in models),
        )
    ]
    for name, model in models.items():
        rare_units = scanned.select("row", explode(col(name)["rare"]).alias("unit"))
        increments = struct(
            lit(0).alias("units"), col("known").cast("bigint").alias("known"), "log10"
        )
        rare_scores = lookup(
            rare_units,
            model.price(rare_units.select("unit").distinct()),
            "unit",
            "left",
        )
        partial_scores.append(rare_scores.select("row", increments.alias(name)))
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_scores
    )
    sums = (
        struct(*(F.sum(col(name)[total]).alias(total) for total in TOTALS)).alias(name)
        for name in models
    )
    return (
        combined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums).drop("row")
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    units, counts = sum_by_key(*map(np.concatenate, zip(*partial_counts)))
    return pa.record_batch({"unit": units, "count": counts})


def _collect_frequent_log_probs(model: LanguageModel) -> dict[str, np.ndarray]:
    table = (
        model.price(get_most_frequent(model.counts).select("unit"))
        .toArrow()
        .sort_by("unit")
    )
    return {name: table[name].to_numpy() for name in ("unit", "log10", "known")}


def _sum_log_probs(
    texts: pa.Array, tokenizer: UnitTokenizer, lookup_table: Mapping[str, np.ndarray]
) -> pa.StructArray:
    """Return each text's unit count, its totals over the units in `lookup_table`, and the `rare` units not in it."""
    unit_count, known_count, rare_count = np.zeros((3, len(texts)), np.int64)
    log10, rare_chunks = np.zeros(len(texts)), []
    for units, offsets in tokenizer(texts):
        unique_units, inverse = distinct(units)
        order = np.argsort(unique_units)
        log_probs = np.empty(len(unique_units))
        is_known = np.empty(len(unique_units), bool)
        log_probs[order] = lookup_sorted(
            lookup_table["unit"], lookup_table["log10"], unique_units[order], np.nan
        )
        is_known[order] = lookup_sorted(
            lookup_table["unit"], lookup_table["known"], unique_units[order], False
        )
        is_rare = np.isnan(log_probs)[inverse]
        unit_count += np.diff(offsets)
        known_count += segment_sums(is_known[inverse], offsets)
        log10 += segment_sums(np.nan_to_num(log_probs)[inverse], offsets)
        rare_count += segment_sums(is_rare, offsets)
        rare_chunks.append(units[is_rare])
    rare_units = to_list_array(
        np.concatenate(rare_chunks), lengths_to_offsets(rare_count)
    )
    return pa.StructArray.from_arrays(
        [unit_count, known_count, log10, rare_units], [*TOTALS, "rare"]
    )

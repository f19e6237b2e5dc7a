"""Joins between a large, skewed fact table and a lookup table."""

import math
from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fangrid.operators.bloom import BloomFilter
from fangrid.parallel import task_slots
from fangrid.settings import BROADCAST_BYTES, SLICE_ROWS
from fangrid.sources.scratch import materialize, materialize_with_metrics

FIELD_OVERHEAD_BYTES = 16
SAMPLE_FRACTION = 0.01

# A key is hot when it exceeds this fraction of the fact rows, so there are fewer than 10,000 hot keys.
HOT_KEY_FRACTION = 1e-4


class LookupTable:
    """A materialized lookup table that is broadcast only if its measured size is small enough.

    Otherwise joins use a shuffle with hot keys salted, after pre-filtering facts with a Bloom filter where possible.
    """

    def __init__(self, rows: DataFrame, key: str):
        field_bytes = (
            coalesce(octet_length(col(name).cast("string")), lit(0))
            for name in rows.columns
        )
        row_bytes = sum(field_bytes, lit(FIELD_OVERHEAD_BYTES * len(rows.columns)))
        self.key = key
        self._scope = copy_context()
        self.rows, metrics = materialize_with_metrics(
            rows, count=count("*"), size=F.sum(row_bytes)
        )
        self.count = metrics["count"]
        self.is_small = (metrics["size"] or 0) <= BROADCAST_BYTES.get(rows.sparkSession)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the table on its key; `how` is `inner`, `left`, `semi` or `anti`."""
        return self._join(
            facts, how, facts.select(self.key).sample(SAMPLE_FRACTION, seed=0)
        )

    def join_each(
        self, rows: DataFrame, key_array: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Explode `key_array` and inner join each element to the table, keeping the given `columns` of `rows`.

        Hot keys are estimated from a sample of the rows, so the full set of arrays is built and exploded only once.
        The elements far outnumber the table's rows, so they are streamed through a hash join without sorting. The
        table must have few rows per key.
        """
        key = explode(key_array).alias(self.key)
        sample = rows.sample(SAMPLE_FRACTION, seed=0).select(key)
        return self._join(rows.select(*columns, key), "inner", sample, streamed=True)

    def sums(
        self, facts: DataFrame, group_cols: Sequence[str], **measures: Column
    ) -> DataFrame:
        """Sum `measures` over the facts whose key is in the table, grouped by `group_cols` from either side."""
        sums = (F.sum(name).alias(name) for name in measures)
        return (
            self.partial_sums(facts, group_cols, **measures)
            .groupBy(*group_cols)
            .agg(*sums)
        )

    def partial_sums(
        self, facts: DataFrame, group_cols: Sequence[str], **measures: Column
    ) -> DataFrame:
        """Return the joined rows that `sums` aggregates.

        A small table is joined to the facts directly. For a large one, the facts are pre-aggregated, which reduces even
        the hottest key to one row per value of the fact-side `group_cols`. These must be low-cardinality (e.g. month).
        """
        fact_cols = [
            self.key,
            *(name for name in group_cols if name not in self.rows.columns),
        ]
        projected = facts.select(
            *fact_cols, *(measure.alias(name) for name, measure in measures.items())
        )
        if self.is_small:
            return self.join(projected)
        pre_aggregated = (
            self.likely_matches(projected)
            .groupBy(fact_cols)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        return pre_aggregated.join(self.rows, self.key)

    def likely_matches(self, facts: DataFrame) -> DataFrame:
        """Pre-filter facts by key without a shuffle. All matching rows are kept, but false positives may remain."""
        if self.is_small:
            return self._broadcast_join(facts, "semi")
        return (
            self._bloom_filter.apply(facts, self._key_hash())
            if self._bloom_filter
            else facts
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter | None:
        """Build the filter lazily in the table's scratch scope, so it outlives the batch that first uses it."""
        max_bytes = BROADCAST_BYTES.get(self.rows.sparkSession)
        return self._scope.copy().run(
            BloomFilter.build, self.rows, self._key_hash(), self.count, max_bytes
        )

    def _key_hash(self) -> Column:
        return xxhash64(col(self.key).cast(self.rows.schema[self.key].dataType))

    def _join(
        self, facts: DataFrame, how: str, sample: DataFrame, streamed: bool = False
    ) -> DataFrame:
        joined = (
            self._broadcast_join(facts, how)
            if self.is_small
            else self._salted_join(facts, how, sample, streamed)
        )
        lookup_cols = [
            name
            for name in self.rows.columns
            if name != self.key and how in ("inner", "left")
        ]
        return joined.select(*facts.columns, *lookup_cols)

    def _broadcast_join(self, facts: DataFrame, how: str) -> DataFrame:
        """Broadcast join on the key's hash, which Spark probes several times faster than a string, then compare keys.

        The comparison uses `between` because Spark would turn an equality predicate back into a join key.
        """
        table = self.rows.withColumn("_hash", self._key_hash()).withColumnRenamed(
            self.key, "_key"
        )
        is_match = (self._key_hash() == col("_hash")) & col(self.key).between(
            col("_key"), col("_key")
        )
        return facts.join(broadcast(table), is_match, how)

    def _salted_join(
        self, facts: DataFrame, how: str, sample: DataFrame, streamed: bool
    ) -> DataFrame:
        """Run a shuffle join, salting the facts of each hot key and replicating its lookup rows once per salt."""
        matches_only = how in ("inner", "semi")
        if matches_only:
            facts, sample = self.likely_matches(facts), self.likely_matches(sample)
        hot_keys = broadcast(self._hot_keys(sample))

        def join_hot_keys(df: DataFrame) -> DataFrame:
            return df.withColumn("_hash", self._key_hash()).join(
                hot_keys, "_hash", "left"
            )

        num_salts = coalesce("_salts", lit(1))
        salted = join_hot_keys(facts)
        if matches_only:
            salted = salted.filter(coalesce("_in_table", lit(True)))
        # Salts must be deterministic across task retries, so exclude floats, whose sums depend on evaluation order.
        # The partition id spreads exact duplicates across salts.
        stable_cols = [
            name
            for name, dtype in facts.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
        salt = pmod(xxhash64(spark_partition_id(), *stable_cols), num_salts)
        salted = salted.select(*facts.columns, salt.alias("_salt"))
        all_salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1))
        replicated = join_hot_keys(self.rows).select(
            *self.rows.columns, all_salts.alias("_salt")
        )
        join_keys = [self.key, "_salt"]
        if not streamed:
            return salted.join(replicated, join_keys, how)
        # A hash join cannot spill, so scale the partition count with the table to bound each task's build side.
        spark = facts.sparkSession
        num_partitions = max(
            task_slots(spark), math.ceil(self.count / SLICE_ROWS.get(spark))
        )
        return salted.repartition(num_partitions, *join_keys).join(
            replicated.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
            how,
        )

    def _hot_keys(self, sample: DataFrame) -> DataFrame:
        """Return the hashes of hot keys, estimated from a sample. Errors affect performance, never correctness."""
        key_hash = self._key_hash().alias("_hash")
        counts, metrics = materialize_with_metrics(
            sample.groupBy(key_hash).count(), rows=F.sum("count")
        )
        rows_per_salt = max(1.0, (metrics["rows"] or 0) * HOT_KEY_FRACTION)
        hot_keys = counts.filter(col("count") > rows_per_salt)
        matched_keys = self.rows.select(key_hash, lit(True).alias("found")).join(
            broadcast(hot_keys), "_hash", "semi"
        )
        return materialize(
            hot_keys.join(matched_keys.distinct(), "_hash", "left").select(
                "_hash",
                ceil(col("count") / rows_per_salt).alias("_salts"),
                col("found").isNotNull().alias("_in_table"),
            )
        )


def lookup(
    facts: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `facts` to `table` through a single-use `LookupTable`."""
    return LookupTable(table, key).join(facts, how)

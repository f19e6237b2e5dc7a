"""Salted joins for skewed data, where a few hot keys account for much of the input or output."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fangrid.parallel import task_slots
from fangrid.settings import SLICE_ROWS
from fangrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A key is hot only if it exceeds 1 / MAX_HOT_KEYS of the total work, which bounds the broadcast table of hot keys.
MAX_HOT_KEYS = 100_000

# Emitting a pair is much cheaper than sorting a row, so a task handles this many times `SLICE_ROWS` pairs.
PAIRS_PER_ROW = 10

SALT = "_salt"


def _hash_key(key: str) -> Column:
    """Hash the key as a string, so both sides of a join agree even if their integer types differ in width."""
    return xxhash64(col(key).cast("string"))


def _add_salt_columns(
    rows: DataFrame, key: str, hot_keys: DataFrame, **salts: Column
) -> DataFrame:
    """Add salt columns computed from the columns of `hot_keys`, which are null for keys that are not hot."""
    joined = rows.withColumn("_hash", _hash_key(key)).join(
        broadcast(hot_keys), "_hash", "left"
    )
    return joined.select(
        *rows.columns, *(salt.alias(name) for name, salt in salts.items())
    )


def _deterministic_salt(num_salts_col: str, rows: DataFrame) -> Column:
    """Derive a salt from the row's values. Floats are excluded because a retried task may sum them in another order."""
    stable_cols = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return pmod(xxhash64(*stable_cols), coalesce(num_salts_col, lit(1)))


def _explode_salts(num_salts_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), coalesce(num_salts_col, lit(1)) - 1))


class HotKeys:
    """The hot keys in the given `columns` of a materialized, deduplicated table, detected by exact counts.

    They are computed once and can be reused across joins, as iterative algorithms require. If there are no hot keys,
    `join` falls back to a regular join.
    """

    def __init__(
        self,
        materialized_df: DataFrame,
        columns: Sequence[str],
        row_count: int | None = None,
    ):
        num_values = (
            materialized_df.count() if row_count is None else row_count
        ) * len(columns)
        rows_per_salt = max(
            SLICE_ROWS.get(materialized_df.sparkSession), num_values / MAX_HOT_KEYS
        )
        self.count = 0
        if num_values > rows_per_salt:
            hashes = materialized_df.select(
                explode(array(*map(_hash_key, columns))).alias("_hash")
            )
            salt_counts = hashes.groupBy("_hash").agg(
                ceil(count("*") / rows_per_salt).alias("_parts")
            )
            self._hubs, self.count = materialize_with_count(
                salt_counts.filter("_parts > 1")
            )

    def scatter(self, facts: DataFrame, key: str) -> DataFrame:
        """Salt and materialize the facts for reuse across repeated `join` calls. A no-op if there are no hot keys."""
        return materialize(self._scattered(facts, key)) if self.count else facts

    def join(
        self, facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join facts to a dimension with few rows per key, salting facts and replicating dimension rows on hot keys."""
        if not self.count:
            return facts.join(dimension, key, how)
        replicated = _add_salt_columns(
            dimension, key, self._hubs, **{SALT: _explode_salts("_parts")}
        )
        return self._scattered(facts, key).join(replicated, [key, SALT], how).drop(SALT)

    def _scattered(self, facts: DataFrame, key: str) -> DataFrame:
        return (
            facts
            if SALT in facts.columns
            else _add_salt_columns(
                facts, key, self._hubs, **{SALT: _deterministic_salt("_parts", facts)}
            )
        )


def balanced_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized, deduplicated tables, balancing the output rows across tasks.

    Adaptive query execution sizes tasks by their input, so it misses keys whose few rows produce very many pairs.
    Such keys are salted in two dimensions, with each input row replicated across one row or column of the salt grid.
    """
    spark = left.sparkSession
    left_counts, right_counts = (
        side.groupBy(key).agg(count("*").alias(name))
        for side, name in ((left, "m"), (right, "n"))
    )
    key_counts = left_counts.join(right_counts, key, "full").fillna(0, ["m", "n"])
    cost = (col("m") + 1.0) * (col("n") + 1.0)
    key_counts, metrics = materialize_with_metrics(key_counts, work=F.sum(cost))
    max_pairs = max(
        SLICE_ROWS.get(spark) * PAIRS_PER_ROW, (metrics["work"] or 0) / MAX_HOT_KEYS
    )
    if (metrics["work"] or 0) <= max_pairs:
        return left.join(right, key)

    grid_height = least(
        ceil(cost / max_pairs), ceil((col("m") + 1) / math.sqrt(max_pairs))
    )
    hot_keys = key_counts.filter(cost > max_pairs).groupBy(
        _hash_key(key).alias("_hash")
    )
    hot_keys = materialize(
        hot_keys.agg(
            F.max(grid_height).alias("_high"),
            F.max(ceil(cost / max_pairs / grid_height)).alias("_wide"),
        )
    )
    left = _add_salt_columns(
        left,
        key,
        hot_keys,
        _row=_deterministic_salt("_high", left),
        _column=_explode_salts("_wide"),
    )
    right = _add_salt_columns(
        right,
        key,
        hot_keys,
        _row=_explode_salts("_high"),
        _column=_deterministic_salt("_wide", right),
    )
    join_keys = [key, "_row", "_column"]
    num_partitions = task_slots(spark)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .drop(*join_keys[1:])
    )

"""Window functions over groups of any size.

A regular window sorts each group in a single task. Here, oversized groups are range-partitioned into contiguous
slices. Windows are evaluated within each slice, then combined with one summary row from each of the other slices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fangrid.functions.values import to_column
from fangrid.settings import SLICE_ROWS
from fangrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SLICE = "_slice"
GROUP = "_group"
SUMMARY = "_summary"
CARRY = "_carry"

# Slice id for rows whose group is not split.
UNSLICED = -1


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted ascending by `order`, which must be unique within a group. Empty `keys` means one group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        rows_per_slice = SLICE_ROWS.get(df.sparkSession)
        rows, row_count = materialize_with_count(df.withColumn(SLICE, lit(UNSLICED)))
        if row_count <= rows_per_slice:
            return cls(rows, keys, order)

        hashed = rows.withColumn(GROUP, xxhash64(SLICE, *keys))
        group_sizes = hashed.groupBy(GROUP).count()
        large_groups, metrics = materialize_with_metrics(
            group_sizes.filter(col("count") > rows_per_slice), rows=F.sum("count")
        )
        if not metrics["rows"]:
            return cls(rows, keys, order)

        # Safe to broadcast: at most one hash per `rows_per_slice` rows. A collision just splits a small group too.
        large_groups = broadcast(large_groups)
        num_slices = max(
            math.ceil(metrics["rows"] / rows_per_slice),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned = (
            hashed.join(large_groups, GROUP, "semi")
            .drop(GROUP)
            .repartitionByRange(num_slices, *keys, *order)
        )
        # Range boundaries are sampled, so materialize to give all downstream readers the same slices.
        sliced = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
        return cls(
            sliced.unionByName(hashed.join(large_groups, GROUP, "anti").drop(GROUP)),
            keys,
            order,
            has_cuts=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def running_sum(self, name: str, weight: Column | str) -> "OrderedGroups":
        """Add the cumulative sum of a non-null weight within each group, including the current row."""
        slice_window = (
            self._window()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        preceding_sum = F.sum(SUMMARY).over(
            _preceding_rows(Window.partitionBy(GROUP).orderBy(SLICE))
        )
        return self._add(
            name,
            F.sum(weight).over(slice_window) + coalesce(CARRY, lit(0)),
            F.sum(weight),
            preceding_sum,
        )

    def running_max(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the cumulative maximum within each group, including the current row and ignoring nulls."""
        slice_window = (
            self._window()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        preceding_max = F.max(SUMMARY).over(
            _preceding_rows(Window.partitionBy(GROUP).orderBy(SLICE))
        )
        return self._add(
            name,
            greatest(F.max(value).over(slice_window), CARRY),
            F.max(value),
            preceding_max,
        )

    def total(self, name: str, weight: Column | str) -> "OrderedGroups":
        """Add the sum of a non-null weight over the whole group."""
        group_window = Window.partitionBy(GROUP)
        group_total = when(
            count("*").over(group_window) > 1, F.sum(SUMMARY).over(group_window)
        )
        return self._add(
            name,
            coalesce(CARRY, F.sum(weight).over(self._window())),
            F.sum(weight),
            group_total,
        )

    def previous(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the nearest non-null value before each row in its group."""
        return self._nearest(name, to_column(value), asc, max_by)

    def following(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the nearest non-null value after each row in its group."""
        return self._nearest(name, to_column(value), desc, min_by)

    def _nearest(
        self, name: str, value: Column, direction, agg_func
    ) -> "OrderedGroups":
        local_value = last(value, ignorenulls=True).over(
            _preceding_rows(self._window().orderBy(*map(direction, self.order)))
        )
        boundary_value = agg_func(value, when(value.isNotNull(), struct(*self.order)))
        carry = last(SUMMARY, ignorenulls=True).over(
            _preceding_rows(Window.partitionBy(GROUP).orderBy(direction(SLICE)))
        )
        return self._add(name, coalesce(local_value, CARRY), boundary_value, carry)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.keys)

    def _add(
        self, name: str, result: Column, summary: Column, carry: Column
    ) -> "OrderedGroups":
        """Add `result` as column `name`.

        `summary` aggregates a group's rows within a slice; `carry` combines those summaries across slices.
        """
        if self.has_cuts:
            # Wrapping the keys in a struct makes the join null-safe, matching window partitioning.
            grouped = self.sliced.withColumn(
                GROUP, struct(lit(0).alias("_any"), *self.keys)
            )
            summaries = (
                grouped.filter(col(SLICE) != UNSLICED)
                .groupBy(GROUP, SLICE)
                .agg(summary.alias(SUMMARY))
            )
            carries = summaries.select(GROUP, SLICE, carry.alias(CARRY)).filter(
                col(CARRY).isNotNull()
            )
            rows = grouped.join(materialize(carries), [GROUP, SLICE], "left")
        else:
            rows = self.sliced.withColumn(CARRY, lit(None))
        return replace(
            self, sliced=rows.select(*self.sliced.columns, result.alias(name))
        )

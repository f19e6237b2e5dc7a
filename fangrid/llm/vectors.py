"""Shared vector search helpers: input validation, bounded-size sharding, and routing query blocks to shards."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fangrid.llm.arrays import flatten_lists, find_run_starts, rebatch_by_key
from fangrid.operators.picking import top_k_per_group
from fangrid.parallel import task_slots
from fangrid.settings import Setting
from fangrid.sources.scratch import materialize_with_count

# Maximum number of queries that a task runs against one shard.
QUERIES_PER_BLOCK = Setting("spark.fangrid.llm.blockQueries", 16_384)

# Runs queries against one shard. Both tables are sorted by `vec_id`. Returns query ids, matched ids and scores.
ShardSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def filter_valid_vectors(vectors: DataFrame, allow_zero: bool) -> tuple[DataFrame, int]:
    """Materialize `vec_id` and `embedding` of the valid rows, and return them with their row count.

    Drops null ids, null vectors, vectors with a null or non-finite component and, unless `allow_zero` is set, zero
    vectors. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_df = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    ).filter("vec_id IS NOT NULL")
    valid_df = valid_df.filter(
        forall(
            "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
        )
    )
    valid_df = (
        valid_df
        if allow_zero
        else valid_df.filter(exists("embedding", lambda x: x != 0))
    )
    return materialize_with_count(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def hash_partition_id(partition_count: int) -> Column:
    """Assign each row to a partition by hashing its id, so that identical vectors do not cause skew."""
    return pmod(xxhash64("vec_id"), lit(partition_count))


def get_partition_count(row_count: int, rows_per_partition: int) -> int:
    return max(1, math.ceil(row_count / rows_per_partition))


def search_shards(
    shards: DataFrame,
    shard_count: int,
    queries: tuple[DataFrame, int],
    search: ShardSearch,
    score_type: str,
    k: int,
) -> DataFrame:
    """Run `search` on every (shard, query block) pair and keep the top `k` results per query.

    Nothing is broadcast, and a task holds one shard and one block at a time regardless of how many there are.
    """
    queries, query_count = queries
    block_count = get_partition_count(
        query_count, QUERIES_PER_BLOCK.get(shards.sparkSession)
    )
    shard_cell_ids = sequence(
        col("shard") * block_count, (col("shard") + 1) * block_count - 1
    )
    query_cell_ids = sequence(
        hash_partition_id(block_count),
        lit(shard_count * block_count - 1),
        lit(block_count),
    )
    replicated = shards.withColumn("cell", explode(shard_cell_ids)).unionByName(
        queries.withColumn("cell", explode(query_cell_ids)), allowMissingColumns=True
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in iter_groups(batches, "cell"):
            shard = cell.filter(cell["shard"].is_valid())
            query_block = cell.filter(cell["shard"].is_null())
            if len(shard) and len(query_block):
                yield pa.record_batch(
                    list(search(shard, query_block)), ["query_id", "vec_id", "score"]
                )

    candidates = repartition_by_group(
        replicated, "cell", shard_count * block_count
    ).mapInArrow(
        search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def repartition_by_group(df: DataFrame, key: str, group_count: int) -> DataFrame:
    """Repartition by `key` with an explicit partition count, so AQE does not coalesce small, compute-heavy groups."""
    partition_count = min(4 * group_count, task_slots(df.sparkSession))
    return df.repartition(partition_count, key).sortWithinPartitions(key, "vec_id")


def iter_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    for table in rebatch_by_key(batches, key):
        starts = find_run_starts(table[key].to_numpy()).tolist()
        for start, end in zip(starts, [*starts[1:], len(table)]):
            yield table[start:end]


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to the rows of a float64 matrix, zero-padded to a common width."""
    flattened = [flatten_lists(table["embedding"]) for table in tables]
    width = max(1, *(np.diff(offsets).max() for _, offsets in flattened))
    matrices = [np.zeros((len(table), width)) for table in tables]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices

"""Shared helpers for text operators: reading a text column and selecting the most frequent vocabulary entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    make_valid_utf8,
)

from fangrid.functions.values import to_column
from fangrid.settings import Setting

# Maximum number of words or n-grams broadcast to executors. Rarer entries use a slower fallback with the same result.
MAX_CACHED_ENTRIES = Setting("spark.fangrid.llm.cachedEntries", 1 << 20)

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 4_000_000) -> None:
    """Limit Arrow batches sent to Python to about `max_bytes` for the rest of the session, unless already configured.

    Spark's default lets a batch of documents reach 64 MB. Every task holds several off-heap copies of its batch, and
    allocators retain that memory after the task ends. The batch size does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, max_bytes)


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(to_column(text).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with columns that operators add."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def get_most_frequent(counts: DataFrame) -> DataFrame:
    """Return at most `MAX_CACHED_ENTRIES` rows with the highest `count` from a materialized DataFrame.

    The threshold comes from a histogram of at most 505 buckets, which avoids a sort and a single-partition stage.
    """
    remaining_capacity = MAX_CACHED_ENTRIES.get(counts.sparkSession)
    bucket_expr = floor(log2("count") * 8)
    for bucket, row_count in sorted(
        counts.groupBy(bucket_expr).agg(count("*")).collect(), reverse=True
    ):
        remaining_capacity -= row_count
        if remaining_capacity < 0:
            return counts.filter(bucket_expr > bucket)
    return counts

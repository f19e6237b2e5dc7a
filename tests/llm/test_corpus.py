import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, repeat

from fangrid.llm.corpus import ARROW_BATCH_BYTES, limit_arrow_batch_size


def test_arrow_batches_respect_size_limit(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)] * len(batch)})

    @arrow_udf("bigint")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    session = spark.newSession()
    limit_arrow_batch_size(session, 50_000)
    texts = session.range(1000, 1400, numPartitions=1).select(
        repeat(col("id").cast("string"), 250).alias("text")
    )
    for result in (
        texts.mapInArrow(measure_batch_sizes, "rows bigint"),
        texts.select(count_batch_rows("text")),
    ):
        sizes = [row[0] for row in result.collect()]
        assert len(sizes) == 400 and max(sizes) <= 51


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "32m"

"""Row counts observed during writes, to avoid rescanning or recomputing a DataFrame just to count it."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class RowCounter:
    """Row count from `observe_row_count` for one write. Run it in a session from `create_observation_session`."""

    def __init__(self):
        self.observation = Observation()

    def count(self) -> int:
        """Block until the write finishes and return its row count, without triggering a Spark job."""
        return self.observation.get["rows"]


def observe_row_count(df: DataFrame, counter: RowCounter | None) -> DataFrame:
    """Attach the observation of `counter` to `df`, or return `df` unchanged if `counter` is None."""
    return (
        df.observe(counter.observation, F.count("*").alias("rows")) if counter else df
    )


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session in the same application, with the same configuration.

    In Spark 4.1 an `Observation` leaves its session unable to apply MLlib's logistic regression models, so
    observations are isolated from the caller's session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which both sessions already share.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session

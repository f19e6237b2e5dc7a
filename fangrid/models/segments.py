"""Market segmentation: cluster games by price, owners, playtime, concurrent users and rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from fangrid import report
from fangrid.functions.values import signed_log1p
from fangrid.operators.picking import top_k
from fangrid.sources.scratch import materialize_with_metrics

LOG_FEATURE_COLUMNS = ("price_usd", "owners_mid", "average_forever", "ccu")
FEATURE_COLUMNS = (*LOG_FEATURE_COLUMNS, "rating")
MAX_ITERATIONS = 50


def game_segments(games: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Return each game's k-means `segment`, numbered by lowest appid, and its `distance` to the segment centroid."""
    valid_games = games.filter(" AND ".join(f"{name} >= 0" for name in FEATURE_COLUMNS))
    log_scaled = valid_games.select(
        "appid",
        *(signed_log1p(name).alias(name) for name in LOG_FEATURE_COLUMNS),
        "rating",
    )
    stats = {
        name: array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURE_COLUMNS
    }
    log_scaled, metrics = materialize_with_metrics(log_scaled, **stats)
    points = log_scaled.select(
        "appid",
        *(_standardize(name, *metrics[name]).alias(name) for name in FEATURE_COLUMNS),
    )
    if not any(stddev for _, stddev in metrics.values()):
        # K-means needs at least two distinct points.
        return points.select(
            "appid", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    points = points.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    model = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01, predictionCol="cluster"
    ).fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        report.log.warning(
            "game segments: not converged after %d steps", MAX_ITERATIONS
        )
    clustered = model.transform(points)
    centroid = array(*map(avg, FEATURE_COLUMNS)).alias("mean")
    segments = top_k(
        clustered.groupBy("cluster").agg(F.min("appid").alias("first"), centroid),
        ["first"],
        k,
    )
    squared_distance = sum(
        F.pow(col(name) - col("mean")[i], 2) for i, name in enumerate(FEATURE_COLUMNS)
    )
    return clustered.join(broadcast(segments), "cluster").select(
        "appid",
        (col("place") - 1).alias("segment"),
        sqrt(squared_distance).alias("distance"),
    )


def _standardize(name: str, mean: float | None, stddev: float | None) -> Column:
    return (col(name) - mean) / stddev if stddev else lit(0.0)

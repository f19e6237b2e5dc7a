"""Predict whether a game is top rated from features that do not depend on its reviews."""

from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from fangrid.functions.games import parse_genres, is_top_rated
from fangrid.functions.values import to_flag, signed_log1p
from fangrid.models.classifier import TEST, TRAIN, fit_and_score

MEASURES = (
    "price_usd",
    "initialprice_usd",
    "discount",
    "owners_mid",
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
    "ccu",
)
GENRE_BUCKETS = 1024


def _measure_features(measure: Column) -> list[Column]:
    """Return the log-scaled measure and flags for zero and null, which indicate missing data rather than a low value."""
    return [
        coalesce(signed_log1p(measure), lit(0.0)),
        to_flag(measure == 0),
        to_flag(measure.isNull()),
    ]


def top_rated_probabilities(games: DataFrame) -> DataFrame:
    """Predict the top-rated probability of cleaned games with a `genre` column. A third of rated games are held out."""
    label = when(col("rating").isNotNull(), is_top_rated())
    split = (
        when(label.isNull(), "unrated")
        .when(col("appid") % 3 == 0, TEST)
        .otherwise(TRAIN)
    )
    numeric_features = [
        feature for name in MEASURES for feature in _measure_features(col(name))
    ]
    hashing_tf = HashingTF(
        inputCol="genres", outputCol="genre_flags", numFeatures=GENRE_BUCKETS
    )
    hashed = hashing_tf.transform(
        games.withColumn("genres", coalesce(parse_genres(), array()))
    )
    with_size_hint = VectorSizeHint(
        inputCol="numbers", size=len(numeric_features), handleInvalid="optimistic"
    ).transform(hashed.withColumn("numbers", array_to_vector(array(*numeric_features))))
    assembled = VectorAssembler(
        inputCols=["numbers", "genre_flags"], outputCol="features"
    ).transform(with_size_hint)
    examples = assembled.select(
        "appid", split.alias("split"), label.alias("label"), "features"
    )
    return fit_and_score(examples, "top-rated classifier", regParam=0.003)

"""Predict whether a fan work is long from its tags, language and completion status."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, lit, when

from fangrid.functions.values import to_flag
from fangrid.functions.works import distinct_tags, is_long
from fangrid.models.classifier import TEST, TRAIN, fit_and_score
from fangrid.plans.cleaning import filter_dated_works

HOLDOUT_START_DATE = date(2023, 1, 1)

# Feature hashing keeps the model size fixed regardless of tag cardinality.
FEATURE_BUCKETS = 2**16


def long_work_probabilities(
    works: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each work with a valid date and word count is long.

    The model is trained on works created before `holdout_start`.
    """
    # Tags never contain a plus sign, so the prefix keeps these terms from colliding with them.
    metadata_terms = array(
        *(
            concat_ws("=", lit(f"+{name}"), name)
            for name in ("language_clean", "is_complete")
        )
    )
    examples = filter_dated_works(works).filter(col("word_count").isNotNull())
    examples = examples.select(
        *("creation_date", "language", "complete", "tags"),
        when(col("created_on") < holdout_start, TRAIN).otherwise(TEST).alias("split"),
        to_flag(is_long()).alias("label"),
        concat(distinct_tags(), metadata_terms).alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    features_df = hashing_tf.transform(examples).drop("terms")
    # With standardization off, regularization keeps weights near zero for rare tags, which have too few examples.
    return fit_and_score(
        features_df, "long-work classifier", regParam=0.001, standardization=False
    )

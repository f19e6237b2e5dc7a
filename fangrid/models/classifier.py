"""Logistic regression for binary classification, with evaluation on held-out rows."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from fangrid import report
from fangrid.sources.scratch import materialize

TRAIN = "train"
TEST = "test"

MAX_ITERATIONS = 100
TOLERANCE = 1e-4


def fit_and_score(
    examples: DataFrame, model_name: str, **hyperparams: float | bool
) -> DataFrame:
    """Fit a model of `label` from `features` on the train `split`, and add every row's positive-class `probability`.

    If the training data has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    examples = materialize(examples)
    train_df = examples.filter(col("split") == TRAIN)
    train_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < train_count:
        model = LogisticRegression(
            family="binomial", maxIter=MAX_ITERATIONS, tol=TOLERANCE, **hyperparams
        ).fit(train_df)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            report.log.warning(
                "%s: not converged after %d steps", model_name, MAX_ITERATIONS
            )
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        scored = examples.withColumn(
            "probability", lit((positive_count + 1) / (train_count + 2))
        )
    scored = scored.select(*examples.columns, "probability").drop("features")
    if report.is_enabled():
        report.figures(
            model_name,
            training_rows=train_count,
            held_out_area_under_roc=held_out_auc(scored),
        )
    return scored


def held_out_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or None if the split does not contain both classes."""
    test_df = scored.filter(col("split") == TEST)
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        test_df
    )

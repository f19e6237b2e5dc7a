"""Statistical analysis of the grid: correlations, an independence test, confidence intervals and regression."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from fangrid.functions.games import is_paid, paid_revenue
from fangrid.functions.values import safe_ratio
from fangrid.operators import quantiles
from fangrid.operators.lookup import LookupTable
from fangrid.plans.grid import CELL
from fangrid.sources.literals import (
    constant_rows,
    unpivot_expressions,
    add_label_placeholders,
)

# 95% critical values for the chi-square (one degree of freedom) and standard normal (two-sided) distributions.
CHI_SQUARE_95 = 3.841
Z_95 = 1.96

# An eigenvalue of the predictors' correlation matrix below this is rounding error and indicates collinearity.
COLLINEARITY_TOLERANCE = 1e-12


def _drop_empty_key_matches(analysis: DataFrame) -> DataFrame:
    """Drop matches on an empty join key, which pair unrelated titles and only add noise."""
    return analysis.filter(col("name_norm") != "")


def _correlation(x: str, y: str) -> Column:
    """Build a Pearson's r aggregate that is null if either column is constant, where `corr` raises in ANSI mode."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def engagement_correlations(analysis: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between a game's fan work count and each performance measure."""
    base_measures = {
        name: col(name).cast("double")
        for name in ("owners_mid", "rating", "ccu", "average_forever")
    }
    measures = {"estimated_revenue": paid_revenue(), **base_measures}
    points = _drop_empty_key_matches(analysis).select(
        col("fic_count").cast("double").alias("x"),
        unpivot_expressions(measures, "measure", "y"),
    )
    points = points.filter(col("y").isNotNull())

    coordinates = points.select(
        "measure",
        unpivot_expressions({axis: col(axis) for axis in "xy"}, "axis", "value"),
    )
    histogram = quantiles.histogram(coordinates, ["measure", "axis"], "value")
    ranks = LookupTable(
        histogram.select(
            struct("measure", "axis", "value").alias("at"),
            quantiles.mean_rank().alias("rank"),
        ),
        "at",
    )
    for axis in "xy":
        join_key = struct("measure", lit(axis).alias("axis"), col(axis).alias("value"))
        points = (
            ranks.join(points.withColumn("at", join_key))
            .withColumnRenamed("rank", f"{axis}_rank")
            .drop("at")
        )
    return (
        add_label_placeholders(points, "measure", list(measures))
        .groupBy("measure")
        .agg(
            count("y").alias("game_count"),
            _correlation("x", "y").alias("pearson"),
            _correlation("x_rank", "y_rank").alias("spearman"),
        )
    )


def independence_test(analysis: DataFrame) -> DataFrame:
    """Return a single row with the grid's 2x2 contingency table, phi coefficient, chi-square test and odds ratio."""
    cells = ("00", "01", "10", "11")
    counts = analysis.agg(
        *(count_if(col(CELL) == cell).alias(f"n{cell}") for cell in cells)
    )
    # The two products may be large and nearly equal, so subtract them as decimals to avoid losing precision.
    decimal_counts = [col(f"n{cell}").cast("decimal(18,0)") for cell in cells]
    determinant = (
        decimal_counts[0] * decimal_counts[3] - decimal_counts[1] * decimal_counts[2]
    ).cast("double")
    n00, n01, n10, n11 = (col(f"n{cell}").cast("double") for cell in cells)
    marginals_product = (n00 + n01) * (n10 + n11) * (n00 + n10) * (n01 + n11)
    chi_square = safe_ratio(
        (n00 + n01 + n10 + n11) * determinant * determinant, marginals_product
    )
    return counts.select(
        "*",
        safe_ratio(determinant, sqrt(marginals_product)).alias("phi"),
        chi_square.alias("chi_square"),
        (chi_square > CHI_SQUARE_95).alias("is_significant"),
        safe_ratio(n00 * n11, n01 * n10).alias("odds_ratio"),
    )


def revenue_intervals(analysis: DataFrame) -> DataFrame:
    """Compute each grid cell's median revenue with a distribution-free 95% confidence interval.

    The number of games below the true median is binomial, so the bounds are two order statistics.
    """
    revenues = analysis.select(CELL, paid_revenue().alias("revenue")).filter(
        col("revenue").isNotNull()
    )
    n = col("total")
    rank_margin = Z_95 / 2 * sqrt(n)
    return (
        quantiles.histogram(revenues, [CELL], "revenue")
        .groupBy(CELL)
        .agg(
            F.sum("rows").alias("game_count"),
            quantiles.lower_median("revenue").alias("median_estimated_revenue"),
            quantiles.value_at("revenue", F.round(n / 2 - rank_margin)).alias("ci_low"),
            quantiles.value_at(
                "revenue", least(F.round(n / 2 + rank_margin + 1), n)
            ).alias("ci_high"),
        )
    )


def revenue_regression(analysis: DataFrame) -> DataFrame:
    """Fit an OLS regression of log revenue on log fan work count, rating and log playtime, returning one row per term.

    Means and covariances are computed in a single pass, so the cost of solving does not depend on the number of games.
    """
    is_eligible = (
        is_paid() & (col("estimated_revenue") > 0) & (col("average_forever") >= 0)
    )
    predictors = {
        "log_fic_count": log("fic_count"),
        "rating": col("rating"),
        "log_playtime": log1p("average_forever"),
    }
    variables = [*predictors.values(), log("estimated_revenue")]
    games = _drop_empty_key_matches(analysis).filter(
        is_eligible & col("rating").isNotNull()
    )
    moments = games.agg(
        count("*").alias("games"),
        array(*map(avg, variables)).alias("means"),
        array(*(F.min(x) < F.max(x) for x in variables)).alias("varies"),
        array(*(array(*(covar_pop(x, y) for y in variables)) for x in variables)).alias(
            "covariances"
        ),
    ).first()
    coefficients, r_squared = _least_squares(moments)
    rows = [
        (term, value, moments.games, r_squared)
        for term, value in zip(["intercept", *predictors], coefficients)
    ]
    schema = "term string, coefficient double, game_count bigint, r_squared double"
    return constant_rows(analysis.sparkSession, rows, schema)


def _least_squares(moments: Row) -> tuple[list[float | None], float | None]:
    """Return the intercept, slopes and R squared for predicting the last variable; all None if the fit isn't unique."""
    null_result = [None] * len(moments.means), None
    if moments.games < len(moments.means) or not all(moments.varies[:-1]):
        return null_result
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return null_result
    slopes = np.linalg.solve(cov_xx, cov_xy)
    r_squared = (
        float(slopes @ cov_xy / covariances[-1, -1]) if moments.varies[-1] else None
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r_squared

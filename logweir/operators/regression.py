"""Least-squares linear regression per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.hints import broadcast_if_small
from logweir.operators.joins import join_null_safe
from logweir.sources.scratch import materialize


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: Column, y: Column
) -> DataFrame:
    """Fit y = intercept + slope * x for each group.

    Also returns the row count `points`, the root mean squared error `rmse`, and `x_values`, the distinct count
    of x capped at three. Residuals are computed in a second pass because deriving them from variances suffers
    from catastrophic cancellation when the fit is good.
    """
    points = df.select(*keys, x.cast("double").alias("x"), y.cast("double").alias("y"))
    has_x_variance = F.min("x") < F.max("x")
    coefficients = points.groupBy(*keys).agg(
        F.when(has_x_variance, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(has_x_variance, F.regr_slope("y", "x")).alias("slope"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )
    x = F.col("x")
    min_x = F.col("min_x")
    max_x = F.col("max_x")
    residual = F.col("y") - F.col("intercept") - F.col("slope") * x
    return (
        join_null_safe(points, broadcast_if_small(materialize(coefficients)), keys)
        .groupBy(*keys, "intercept", "slope")
        .agg(
            F.count("*").alias("points"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.max(F.when(x == min_x, 1).when(x == max_x, 2).otherwise(3)).alias(
                "x_values"
            ),
        )
    )

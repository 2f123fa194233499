"""Ordinary least squares with an intercept and two regressors, in one pass.

The fit needs only first and second moments of the rows, which Spark
gathers in a single distributed aggregate (``covar_pop`` and ``var_pop``
merge numerically stable partial moments). The 2 x 2 normal equations are
then solved in column expressions, so the result stays a lazy one-row
DataFrame and no rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fit counts as not unique when the regressors' covariance determinant is
# this small relative to the product of their variances (collinear inputs).
SINGULAR_TOLERANCE = 1e-12


def fit_two_regressors(
    df: DataFrame,
    y: Column,
    x1: Column,
    x2: Column,
    names: tuple[str, str, str] = ("intercept", "coef_1", "coef_2"),
) -> DataFrame:
    """Least-squares ``y ~ b0 + b1*x1 + b2*x2`` over rows where all three are present.

    Returns one row: the three coefficients, ``rows`` used and ``r2``.
    Coefficients are null when the fit is not unique (fewer than three rows,
    or a constant or collinear regressor).
    """
    rows = df.select(y.alias("y"), x1.alias("x1"), x2.alias("x2")).dropna()
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("v11"),
        F.var_pop("x2").alias("v22"),
        F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("c1y"),
        F.covar_pop("x2", "y").alias("c2y"),
        F.var_pop("y").alias("vy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    unique = (F.col("n") >= 3) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("v11") * F.col("v22"))
    b1 = F.when(unique, (F.col("v22") * F.col("c1y") - F.col("v12") * F.col("c2y")) / det)
    b2 = F.when(unique, (F.col("v11") * F.col("c2y") - F.col("v12") * F.col("c1y")) / det)
    solved = m.select("*", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    explained = F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y")
    r2 = F.when(F.col("vy") > 0, explained / F.col("vy"))
    return solved.select(
        b0.alias(names[0]),
        F.col("b1").alias(names[1]),
        F.col("b2").alias(names[2]),
        F.col("n").cast("long").alias("rows"),
        r2.alias("r2"),
    )

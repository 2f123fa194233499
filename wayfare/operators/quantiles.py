"""Exact quantiles per group, computed from value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """(keys..., one column per entry of ``percents``, rows) over non-null values.

    The p-percent quantile is the smallest value that at least p % of the group's
    values don't exceed, so it always occurs. Equal values are counted before the
    shuffle by group: a group with many rows costs only its distinct values.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*keys)
    placed = counted.select(
        *keys,
        value,
        F.sum("__n").over(group.orderBy(value)).alias("__upto"),
        F.sum("__n").over(group).alias("__all"),
    )
    reached = [
        F.min(F.when(F.col("__upto") * 100 >= F.col("__all") * percent, F.col(value))).alias(name)
        for name, percent in percents.items()
    ]
    return placed.groupBy(*keys).agg(*reached, F.max("__all").alias("rows"))

"""Top-k selections with deterministic tie-breaks.

``top_k`` is planned as ``TakeOrderedAndProject`` (each task keeps its own
k best rows, no global sort). ``top_k_per_group`` ranks with a window that
Spark plans with a group limit before the shuffle. Both are meant for
already-aggregated inputs; rank after aggregating, not over raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (``row_number``)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def extreme_groups(counts: DataFrame, key: str, value: str = "count") -> DataFrame:
    """Two rows, ``slowest`` and ``busiest``: the key with the least and most ``value``.

    Ties go to the smallest key; a null key loses ties to any real key.
    One pass over ``counts``; no sort.
    """

    def ordered(v: Column) -> Column:
        return F.struct(v.alias("v"), F.col(key).isNull().alias("null_key"), F.col(key).alias("k"))

    agg = counts.agg(
        F.min(ordered(F.col(value))).alias("lo"),
        F.min(ordered(-F.col(value))).alias("hi"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("slowest").alias("kind"), F.col("lo.k").alias(key), F.col("lo.v").alias(value)),
                F.struct(F.lit("busiest").alias("kind"), F.col("hi.k").alias(key), (-F.col("hi.v")).alias(value)),
            )
        )
    )

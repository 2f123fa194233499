"""Looking back or ahead along a timeline, without one task seeing all of it.

Time is cut into slices of fixed length. What a slice needs to know of the others, the
running total or the nearest mark, is worked out from one row for each slice and carried
into it. So neither a busy key nor a long period gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def _slice(at: str) -> Column:
    return F.floor(F.unix_timestamp(at) / SLICE_SECONDS)


def nearest_marks(moments: DataFrame, keys: list[str], at: str, marks: dict[str, bool], later: bool = False) -> DataFrame:
    """For each moment of each key, the nearest earlier moment that has a mark.

    ``moments`` has columns for the keys and the time ``at``, and a boolean one for each
    mark; ``marks`` tells whether a moment's own mark counts for it. With ``later`` the
    nearest later moments are found. Returns one row for each distinct (keys, at), in which
    every mark's column holds that time, or null without one. Moments without a key or a
    time are left out.
    """
    present = moments.dropna(subset=[*keys, at])
    distinct = present.groupBy(*keys, at).agg(*(F.max(mark).alias(mark) for mark in marks)).withColumn("__slice", _slice(at))
    nearest, towards = (F.min, F.desc) if later else (F.max, F.asc)
    times = {mark: F.when(F.col(mark), F.col(at)) for mark in marks}
    slices = distinct.groupBy(*keys, "__slice").agg(*(nearest(time).alias(mark) for mark, time in times.items()))
    others = Window.partitionBy(*keys).orderBy(towards("__slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "__slice", *(nearest(mark).over(others).alias(f"__{mark}") for mark in marks))
    own = Window.partitionBy(*keys, "__slice").orderBy(towards(at))
    found = [
        F.coalesce(
            nearest(times[mark]).over(own.rowsBetween(Window.unboundedPreceding, 0 if itself else -1)), F.col(f"__{mark}")
        ).alias(mark)
        for mark, itself in marks.items()
    ]
    return distinct.join(carried, [*keys, "__slice"]).select(*keys, at, *found)


def running_total(changes: DataFrame, at: str, change: str, total: str = "total") -> DataFrame:
    """The sum of ``change`` up to each moment at which it alters: (at, total)."""
    moments = changes.groupBy(at).agg(F.sum(change).alias("__change")).where("__change <> 0").withColumn("__slice", _slice(at))
    slices = moments.groupBy("__slice").agg(F.sum("__change").alias("__sum"))
    # One row for each hour that has a change: few, however many changes there are.
    before = F.sum("__sum").over(Window.orderBy("__slice")) - F.col("__sum")
    own = F.sum("__change").over(Window.partitionBy("__slice").orderBy(at))
    return moments.join(slices.select("__slice", before.alias("__before")), "__slice").select(
        at, (own + F.col("__before")).alias(total)
    )

"""Time features of a trip, computed on wall-clock timestamps.

Timestamps are taken as stored (``TIMESTAMP_NTZ``): hours, dates and
durations never shift with the session time zone. Every feature is a plain
Catalyst expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Time-of-day periods by pickup hour: [start, end) in hours; others are the default.
DAY_PERIODS = (("Morning", 6, 12), ("Afternoon", 12, 17), ("Evening", 17, 22))
DEFAULT_PERIOD = "Late Night"

# English weekday names, numbered as Spark's dayofweek: 1 = Sunday ... 7 = Saturday.
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Whole-second difference ``end - start`` in minutes, as a double.

    Zero and negative durations are kept; a null timestamp gives null.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60)


def duration_seconds(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Whole-second difference ``end - start`` as a long."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def label_ranges(value: Column, ranges=DAY_PERIODS, default: str = DEFAULT_PERIOD) -> Column:
    """Label ``value`` by half-open ranges ``(label, lo, hi)``; first match wins.

    A null value matches no range and takes ``default``.
    """
    expr = None
    for label, lo, hi in ranges:
        cond = (value >= lo) & (value < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def label_values(value: Column, labels: dict, default: str) -> Column:
    """Map discrete values to labels; anything else (null included) is ``default``."""
    expr = None
    for key, label in labels.items():
        expr = F.when(value == key, label) if expr is None else expr.when(value == key, label)
    return expr.otherwise(default)


def time_period(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-16, Evening 17-21, else Late Night (null too)."""
    return label_ranges(hour, DAY_PERIODS, DEFAULT_PERIOD)


def day_name(day_of_week: Column) -> Column:
    """English name of a 1 = Sunday weekday number; null falls to Saturday."""
    named = {i + 1: name for i, name in enumerate(DAY_NAMES[:-1])}
    return label_values(day_of_week, named, DAY_NAMES[-1])


def with_time_features(df: DataFrame, start: str = PICKUP, end: str = DROPOFF) -> DataFrame:
    """Append duration, pickup date, hour, period, weekday number and name."""
    hour = F.hour(start)
    dow = F.dayofweek(start)
    return df.withColumns(
        {
            "trip_duration_minutes": duration_minutes(start, end),
            "pickup_date": F.to_date(start),
            "pickup_hour": hour,
            "time_period": time_period(hour),
            "day_of_week": dow,
            "day_name": day_name(dow),
        }
    )

"""Trips along the time axis: how many are under way, and when a zone last got a cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.time import DROPOFF, PICKUP, duration_seconds
from wayfare.operators.timeline import nearest_marks, running_total
from wayfare.plans import inputs
from wayfare.storage import publish_and_read
from wayfare.workspace import table_path


def under_way_timeline(trips: DataFrame) -> DataFrame:
    """Every moment at which the number of trips under way changes, with the new number.

    A trip counts from its pickup to just before its dropoff; one that doesn't end after
    it began never counts.
    """
    ends = F.array(
        F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("change")),
    )
    changes = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(F.inline(ends))
    return running_total(changes, "moment", "change", "trips")


def daily_peaks(timeline: DataFrame) -> DataFrame:
    """The largest number on each date, and the first moment that has it.

    Dates without a change are included as long as a trip is under way.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    days = timeline.groupBy(F.to_date("moment").alias("day")).agg(
        F.min(F.struct((-F.col("trips")).alias("order"), "moment", "trips")).alias("top"),
        F.min("moment").alias("first_change"),
        F.max_by("trips", "moment").alias("at_end"),
    )
    by_day = Window.orderBy("day")  # one row for each date
    days = days.withColumns({"at_start": F.lag("at_end", 1, 0).over(by_day), "next_day": F.lead("day").over(by_day)})
    opens_at_peak = (F.col("first_change") > midnight) & (F.col("at_start") >= F.col("top.trips"))
    own = F.struct(
        "day",
        F.when(opens_at_peak, F.col("at_start")).otherwise(F.col("top.trips")).alias("peak_trips"),
        F.when(opens_at_peak, midnight).otherwise(F.col("top.moment")).alias("peak_start"),
    )
    passed = F.when(
        (F.col("at_end") > 0) & (F.col("next_day") > F.date_add("day", 1)),
        F.transform(
            F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1)),
            lambda day: F.struct(
                day.alias("day"), F.col("at_end").alias("peak_trips"), day.cast("timestamp_ntz").alias("peak_start")
            ),
        ),
    )
    every = F.concat(F.array(own), F.coalesce(passed, F.array().cast("array<struct<day:date,peak_trips:bigint,peak_start:timestamp_ntz>>")))
    return days.select(F.inline(every)).where("peak_trips > 0")


def trips_under_way(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the timeline of trips under way at once, and return each date's peak."""
    timeline = under_way_timeline(inputs.trips(spark, source_dir))
    return daily_peaks(publish_and_read(timeline, output or table_path(spark, "trips_under_way")))


TRIPS_UNDER_WAY_SQL = """
WITH valid AS (SELECT * FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
changes AS (SELECT tpep_pickup_datetime AS moment, 1 AS change FROM valid
            UNION ALL SELECT tpep_dropoff_datetime, -1 FROM valid),
moments AS (SELECT moment, SUM(change) AS change FROM changes GROUP BY moment),
steps AS (SELECT moment, SUM(change) OVER (ORDER BY moment) AS trips, LEAD(moment) OVER (ORDER BY moment) AS until FROM moments),
dated AS (SELECT unnest(generate_series(moment::DATE::TIMESTAMP, until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))::DATE AS day,
                 moment, trips FROM steps WHERE trips > 0)
SELECT day, MAX(trips)::BIGINT AS peak_trips, arg_min(greatest(moment, day::TIMESTAMP), (-trips, moment)) AS peak_start
FROM dated GROUP BY day
"""


def with_last_dropoff(trips: DataFrame) -> DataFrame:
    """Each trip with the last dropoff in its pickup zone before it began, and the seconds since."""
    ends = F.array(
        F.struct(F.col("PULocationID").alias("zone"), F.col(PICKUP).alias("moment"), F.lit(False).alias("last_dropoff")),
        F.struct(F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("moment"), F.lit(True).alias("last_dropoff")),
    )
    # Looked up once for each zone and second, however many trips begin there then.
    last = nearest_marks(trips.select(F.inline(ends)), ["zone"], "moment", {"last_dropoff": False})
    same = (F.col("PULocationID") == F.col("zone")) & (F.col(PICKUP) == F.col("moment"))
    return trips.join(last, same, "left").select(
        *trips.columns, "last_dropoff", duration_seconds("last_dropoff", PICKUP).alias("gap_seconds")
    )


def trips_last_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each trip's pickup zone had been without an arriving cab."""
    return with_last_dropoff(inputs.trips(spark, source_dir))


TRIPS_LAST_DROPOFF_SQL = """
WITH dropoffs AS (SELECT DISTINCT DOLocationID AS zone, tpep_dropoff_datetime AS last_dropoff FROM trips)
SELECT trips.*, last_dropoff, date_diff('second', last_dropoff, tpep_pickup_datetime) AS gap_seconds
FROM trips ASOF LEFT JOIN dropoffs ON PULocationID = zone AND tpep_pickup_datetime > last_dropoff
"""

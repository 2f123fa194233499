"""Side-by-side comparison of the earlier and the later monthly extract.

The extracts differ in column types (integer or double party sizes) and
in extra fee columns. Each comparison selects only the shared columns it
needs, tags rows with their period, and aggregates once over the union,
so both extracts are scanned once and shuffled together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.time import PICKUP
from wayfare.operators.measures import grouped, mean_of, row_count
from wayfare.plans import inputs
from wayfare.plans.borough_reports import by_pickup_borough
from wayfare.plans.trip_reports import DUCK_HOUR, duck_mean

COMPARED = ("PULocationID", "tpep_pickup_datetime", "trip_distance", "total_amount", "passenger_count")


def tagged_extracts(spark: SparkSession, source_dir: str, columns=COMPARED) -> DataFrame:
    """Both extracts' ``columns`` with a ``period`` tag: 'earlier' and 'later'."""
    earlier = inputs.trips(spark, source_dir).select(F.lit("earlier").alias("period"), *columns)
    later = inputs.trips_later(spark, source_dir).select(F.lit("later").alias("period"), *columns)
    if "passenger_count" in columns:
        earlier = earlier.withColumn("passenger_count", F.col("passenger_count").cast("double"))
        later = later.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    return earlier.unionByName(later)


def period_measures():
    return [
        row_count("trips"),
        mean_of("avg_distance", F.col("trip_distance")),
        mean_of("avg_fare", F.col("total_amount")),
        mean_of("avg_passengers", F.col("passenger_count")),
    ]


def trips_compare_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip count and mean distance, total and passengers per extract."""
    return grouped(tagged_extracts(spark, source_dir), ["period"], period_measures()).orderBy("period")


TRIPS_COMPARE_PERIODS_SQL = f"""
SELECT period, COUNT(*) AS trips, {duck_mean('trip_distance')} AS avg_distance,
       {duck_mean('total_amount')} AS avg_fare, {duck_mean('passenger_count')} AS avg_passengers
FROM (SELECT 'earlier' AS period, trip_distance, total_amount, CAST(passenger_count AS DOUBLE) AS passenger_count FROM trips
      UNION ALL
      SELECT 'later', trip_distance, total_amount, passenger_count FROM trips_later)
GROUP BY 1 ORDER BY 1
"""


def trips_compare_periods_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """The period comparison per pickup borough."""
    df = by_pickup_borough(
        tagged_extracts(spark, source_dir), inputs.zones(spark, source_dir), period_measures(), keys=["period"]
    )
    return df.select("period", "pickup_borough", "trips", "avg_distance", "avg_fare", "avg_passengers").orderBy(
        "period", F.asc_nulls_last("pickup_borough")
    )


TRIPS_COMPARE_PERIODS_BY_BOROUGH_SQL = f"""
SELECT period, z.Borough AS pickup_borough, COUNT(*) AS trips, {duck_mean('trip_distance')} AS avg_distance,
       {duck_mean('total_amount')} AS avg_fare, {duck_mean('passenger_count')} AS avg_passengers
FROM (SELECT 'earlier' AS period, PULocationID, trip_distance, total_amount,
             CAST(passenger_count AS DOUBLE) AS passenger_count FROM trips
      UNION ALL
      SELECT 'later', PULocationID, trip_distance, total_amount, passenger_count FROM trips_later) t
LEFT JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def trips_compare_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each extract's trips per pickup hour."""
    counts = (
        tagged_extracts(spark, source_dir, columns=(PICKUP,))
        .where(F.col(PICKUP).isNotNull())
        .groupBy("period", F.hour(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The window runs over at most 24 rows per period.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("period"))
    return counts.withColumn("share", share).orderBy("period", "pickup_hour")


TRIPS_COMPARE_HOURS_SQL = f"""
WITH c AS (SELECT period, pickup_hour, COUNT(*) AS count FROM
           (SELECT 'earlier' AS period, {DUCK_HOUR} AS pickup_hour FROM trips WHERE tpep_pickup_datetime IS NOT NULL
            UNION ALL
            SELECT 'later', {DUCK_HOUR} FROM trips_later WHERE tpep_pickup_datetime IS NOT NULL)
           GROUP BY 1, 2)
SELECT period, pickup_hour, count, count / SUM(count) OVER (PARTITION BY period) AS share
FROM c ORDER BY 1, 2
"""

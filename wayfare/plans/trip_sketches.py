"""Approximate per-group statistics from mergeable sketches.

Quantiles come from ``percentile_approx`` (Greenwald-Khanna summaries
merged across tasks) and distinct counts from ``approx_count_distinct``
(HyperLogLog++). Both keep a small fixed-size state per group, so a hot
group costs no more memory than a cold one and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.time import PICKUP, duration_minutes
from wayfare.operators.enrich import lookup
from wayfare.plans import inputs
from wayfare.plans.borough_reports import BOROUGH
from wayfare.workspace import run_path

# Rank error of the quantile summaries is 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 100_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.015


def approx_distance_quantiles_by_borough(
    spark: SparkSession, source_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile distance per pickup borough."""
    trips = inputs.trips(spark, source_dir).where(F.col("trip_distance") > 0).select("PULocationID", "trip_distance")
    enriched = lookup(trips, inputs.zones(spark, source_dir), "LocationID", {"pickup": "PULocationID"}, BOROUGH)
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.groupBy("pickup_borough")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("trips"))
        .select(
            "pickup_borough",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "trips",
        )
    )


def approx_duration_median_by_hour(
    spark: SparkSession, source_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median positive duration (minutes) per pickup hour."""
    d = duration_minutes()
    return (
        inputs.trips(spark, source_dir)
        .select(F.hour(PICKUP).alias("pickup_hour"), d.alias("d"))
        .where(F.col("d") > 0)
        .groupBy("pickup_hour")
        .agg(F.percentile_approx("d", 0.5, accuracy).alias("median_minutes"), F.count(F.lit(1)).alias("trips"))
        .orderBy("pickup_hour")
    )


def approx_distinct_routes_by_day(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct (pickup zone, dropoff zone) pairs per pickup date."""
    return (
        inputs.trips(spark, source_dir)
        .where(F.col(PICKUP).isNotNull())
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("routes"))
        .orderBy("pickup_date")
    )


def add_route_summaries(trips: DataFrame, table: str) -> None:
    """Append a summary of each pickup date's routes to ``table``.

    A summary is a sketch of fixed size that estimates distinct routes and can be merged
    with others. Adding a trip twice changes nothing, so a repeated run does no harm.
    """
    route = F.col("PULocationID").cast("long") * F.lit(1 << 32) + F.col("DOLocationID")
    days = trips.where(F.col(PICKUP).isNotNull()).groupBy(F.to_date(PICKUP).alias("day"))
    days.agg(F.hll_sketch_agg(route, F.lit(14)).alias("routes")).write.mode("append").parquet(table)


def distinct_routes_by_range(spark: SparkSession, table: str) -> DataFrame:
    """Estimated distinct routes of every range of dates, from the summaries in ``table`` alone."""
    summaries = spark.read.schema("day date, routes binary").parquet(table)
    days = summaries.groupBy("day").agg(F.hll_union_agg("routes").alias("routes"))
    # One row for each date; ranges grow by a date at a time from each first one on.
    starts = F.collect_list("day").over(Window.orderBy("day"))
    ranges = days.withColumn("starts", starts).select(F.explode("starts").alias("first_day"), F.col("day").alias("last_day"), "routes")
    merged = F.hll_union_agg("routes").over(Window.partitionBy("first_day").orderBy("last_day"))
    return ranges.select("first_day", "last_day", F.hll_sketch_estimate(merged).cast("double").alias("routes"))


def approx_distinct_routes_by_range(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Approximate distinct zone-to-zone routes in any range of pickup dates."""
    table = table or run_path(spark, "route_summaries")
    add_route_summaries(inputs.trips(spark, source_dir), table)
    return distinct_routes_by_range(spark, table)

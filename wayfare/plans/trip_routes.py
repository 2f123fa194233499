"""Travel times per route, cabs per zone, and tips by means of payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.time import DROPOFF, PICKUP, duration_seconds
from wayfare.operators.graph import shortest_paths
from wayfare.operators.quantiles import exact_quantiles
from wayfare.plans import inputs
from wayfare.workspace import work_dir

ROUTE = ["PULocationID", "DOLocationID"]


def hour_start(time: str) -> Column:
    """The wall-clock time cut to its full hour."""
    return F.timestamp_add("HOUR", F.hour(time), F.to_date(time).cast("timestamp_ntz"))


def trips_tip_share_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of tip / fare per payment type, over trips with a fare and no negative tip."""
    paid = inputs.trips(spark, source_dir).where("tip_amount >= 0 and fare_amount > 0")
    return paid.groupBy("payment_type").agg(
        F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_share"), F.count("*").alias("trips")
    )


TRIPS_TIP_SHARE_BY_PAYMENT_SQL = """
SELECT payment_type, AVG(tip_amount / fare_amount) AS avg_tip_share, COUNT(*) AS trips
FROM trips WHERE tip_amount >= 0 AND fare_amount > 0 GROUP BY payment_type
"""


def trips_route_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of positive durations, in minutes, per route."""
    timed = inputs.trips(spark, source_dir).select(*ROUTE, duration_seconds().alias("seconds")).where("seconds > 0")
    found = exact_quantiles(timed, ROUTE, "seconds", {"median": 50, "p90": 90})
    return found.select(
        *ROUTE,
        (F.col("median") / 60).alias("median_minutes"),
        (F.col("p90") / 60).alias("p90_minutes"),
        F.col("rows").alias("trips"),
    )


SECONDS_SQL = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"

TRIPS_ROUTE_DURATION_QUANTILES_SQL = f"""
SELECT PULocationID, DOLocationID, quantile_disc(s, 0.5) / 60 AS median_minutes,
       quantile_disc(s, 0.9) / 60 AS p90_minutes, COUNT(*) AS trips
FROM (SELECT PULocationID, DOLocationID, {SECONDS_SQL} AS s FROM trips) WHERE s > 0 GROUP BY ALL
"""


def trips_route_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose duration lies over 1.5 quartile ranges outside their route's quartiles."""
    trips = inputs.trips(spark, source_dir)
    timed = trips.withColumn("duration_seconds", duration_seconds())
    spread = 1.5 * (F.col("q3") - F.col("q1"))
    limits = exact_quantiles(timed, ROUTE, "duration_seconds", {"q1": 25, "q3": 75}).select(
        *ROUTE, (F.col("q1") - spread).alias("low_limit"), (F.col("q3") + spread).alias("high_limit")
    )
    outside = timed.join(limits, ROUTE).where("duration_seconds < low_limit or duration_seconds > high_limit")
    return outside.select(*trips.columns, "duration_seconds", "low_limit", "high_limit")


TRIPS_ROUTE_OUTLIERS_SQL = f"""
WITH timed AS (SELECT *, {SECONDS_SQL} AS duration_seconds FROM trips),
quartiles AS (SELECT PULocationID, DOLocationID, quantile_disc(duration_seconds, 0.25) AS q1,
                     quantile_disc(duration_seconds, 0.75) AS q3 FROM timed GROUP BY ALL),
limits AS (SELECT PULocationID, DOLocationID, (q1 - 1.5 * (q3 - q1))::DOUBLE AS low_limit,
                  (q3 + 1.5 * (q3 - q1))::DOUBLE AS high_limit FROM quartiles)
SELECT timed.*, low_limit, high_limit FROM timed JOIN limits USING (PULocationID, DOLocationID)
WHERE duration_seconds < low_limit OR duration_seconds > high_limit
"""


def zone_cab_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips begun and ended per zone and hour, and how many more have ended there so far."""
    ends = F.array(
        F.struct(F.col("PULocationID").alias("zone_id"), hour_start(PICKUP).alias("hour_start"), F.lit(1).alias("began")),
        F.struct(F.col("DOLocationID").alias("zone_id"), hour_start(DROPOFF).alias("hour_start"), F.lit(0).alias("began")),
    )
    hours = inputs.trips(spark, source_dir).select(F.inline(ends)).groupBy("zone_id", "hour_start").agg(
        F.count_if(F.col("began") == 1).alias("pickups"), F.count_if(F.col("began") == 0).alias("dropoffs")
    )
    so_far = Window.partitionBy("zone_id").orderBy("hour_start")
    return hours.withColumn("balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


ZONE_CAB_BALANCE_SQL = """
WITH ends AS (
  SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS p, 0 AS d FROM trips
  UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trips),
hours AS (SELECT zone_id, hour_start, SUM(p)::BIGINT AS pickups, SUM(d)::BIGINT AS dropoffs FROM ends GROUP BY ALL)
SELECT *, SUM(dropoffs - pickups) OVER (PARTITION BY zone_id ORDER BY hour_start NULLS FIRST)::BIGINT AS balance
FROM hours
"""


def next_month(trips: DataFrame) -> dt.date | None:
    """First day after the month that most pickups fall in; None without pickups."""
    months = trips.groupBy(F.trunc(F.to_date(PICKUP), "month").alias("month")).count()
    main = months.where("month is not null").orderBy(F.desc("count"), "month").first()
    return (main["month"] + dt.timedelta(days=32)).replace(day=1) if main else None


def zone_demand_forecast(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Expected pickups per zone and hour for the ``days`` after the extract's main month.

    The forecast is the zone's mean for that weekday and hour over the last four weeks
    of the month, days without a pickup included. Hours in which a zone had no pickup
    in these weeks have no row: nothing is expected there.
    """
    trips = inputs.trips(spark, source_dir)
    start = next_month(trips) or dt.date.max - dt.timedelta(days=days)
    day = F.to_date(PICKUP)
    recent = trips.where((day >= start - dt.timedelta(weeks=4)) & (day < start))
    usual = recent.groupBy(
        F.col("PULocationID").alias("zone_id"), F.dayofweek(PICKUP).alias("weekday"), F.hour(PICKUP).alias("hour")
    ).agg((F.count("*") / 4).alias("expected_pickups"))
    ahead = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    coming = ahead.withColumn("weekday", F.dayofweek("date"))
    return usual.join(F.broadcast(coming), "weekday").select(
        "zone_id",
        F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz")).alias("hour_start"),
        "expected_pickups",
    )


def zone_fastest_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest way between any two zones, through other zones where that saves time.

    A direct link takes the median duration of its trips.
    """
    work_dir(spark)
    timed = inputs.trips(spark, source_dir).select(*ROUTE, duration_seconds().alias("duration"))
    timed = timed.where("duration > 0 and PULocationID <> DOLocationID")
    links = exact_quantiles(timed, ROUTE, "duration", {"seconds": 50}).drop("rows").toDF("from_zone", "to_zone", "seconds").checkpoint()
    fastest = shortest_paths(links, "from_zone", "to_zone", "seconds")
    direct = links.withColumnRenamed("seconds", "direct_seconds")
    return fastest.join(direct, ["from_zone", "to_zone"], "left").select("from_zone", "to_zone", "seconds", "direct_seconds", "path")


def trips_shared_rides(spark: SparkSession, source_dir: str, minutes: int = 5) -> DataFrame:
    """Cab rides that each route could save if trips beginning within ``minutes`` shared a cab in pairs.

    Trips in a row, each begun soon after the one before, can always be paired as
    neighbours, so a row of n saves n / 2 rides, rounded down. Repeated rows are one trip.
    """
    begun = inputs.trips(spark, source_dir).distinct().groupBy(*ROUTE, PICKUP).agg(F.count("*").alias("trips"))
    of_route = Window.partitionBy(*ROUTE).orderBy(PICKUP)
    apart = F.col(PICKUP) > F.timestamp_add("MINUTE", F.lit(minutes), F.lag(PICKUP).over(of_route))
    rows = begun.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("row", F.sum("apart").over(of_route))
    rows = rows.groupBy(*ROUTE, "row").agg(F.sum("trips").alias("trips"))
    return rows.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("saved_rides"))


TRIPS_SHARED_RIDES_SQL = """
WITH distinct_trips AS (SELECT DISTINCT * FROM trips),
marked AS (SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t, row_number() OVER w AS n,
                  coalesce(tpep_pickup_datetime > LAG(tpep_pickup_datetime) OVER w + INTERVAL 5 MINUTE, true)::INT AS apart
           FROM distinct_trips WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)),
numbered AS (SELECT *, SUM(apart) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY n) AS line FROM marked),
lines AS (SELECT PULocationID, DOLocationID, COUNT(*) AS n FROM numbered GROUP BY PULocationID, DOLocationID, line)
SELECT PULocationID, DOLocationID, SUM(n)::BIGINT AS trips, SUM(n // 2)::BIGINT AS saved_rides FROM lines GROUP BY ALL
"""

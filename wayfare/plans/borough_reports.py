"""Reports that attach the zone lookup to trips: boroughs, zones, routes.

The lookup is small and fixed (one row per zone id), while trips grow
without bound and one pickup zone can hold a large share of them. So most
reports aggregate trips by zone id (and any other key) first, then attach
boroughs to that partial result and finish the aggregation there
(:func:`wayfare.operators.measures.grouped_via_lookup`). A hot zone is
absorbed by the map-side partial aggregate and no trip row is joined.

A zone id without a lookup row, or whose Borough is null, falls into one
null borough group. The lookup key must be unique (see
:func:`wayfare.plans.trip_jobs.load_zone_lookup`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.time import PICKUP, day_name, duration_minutes, time_period
from wayfare.operators.enrich import lookup
from wayfare.operators.ids import attach_ids, positioned_rows
from wayfare.operators.measures import (
    Measure,
    count_where,
    grouped_via_lookup,
    mean_of,
    row_count,
)
from wayfare.operators.ranking import top_k, top_k_per_group
from wayfare.plans import inputs
from wayfare.plans.trip_reports import DUCK_DAY_NAME, DUCK_DOW, DUCK_DURATION, DUCK_HOUR, DUCK_PERIOD, duck_mean

BOROUGH = {"Borough": "borough"}
ZONE = {"Zone": "zone"}

# The four pickup boroughs of the weekday ranking, unless others are given.
DEFAULT_RANKED_BOROUGHS = ("Corvale", "Dunmarsh", "Ebbridge", "Fallowmere")

# DuckDB: trips with the pickup borough attached (left join, nulls kept).
DUCK_PICKUP_BOROUGH = (
    "(SELECT t.*, z.Borough AS pickup_borough FROM trips t "
    "LEFT JOIN zones z ON t.PULocationID = z.LocationID)"
)


def by_pickup_borough(
    trips: DataFrame,
    zones: DataFrame,
    measures: Sequence[Measure],
    keys: Sequence[str] = (),
    role: str = "pickup",
    fact_key: str = "PULocationID",
) -> DataFrame:
    """Measures per looked-up borough of ``fact_key`` (and ``keys``)."""
    return grouped_via_lookup(trips, fact_key, zones, "LocationID", BOROUGH, keys, measures, role=role)


def _busiest_first(df: DataFrame, value: str, borough: str = "pickup_borough") -> DataFrame:
    return df.orderBy(F.desc(value), F.asc_nulls_last(borough))


def trips_pickups_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup borough, busiest first."""
    df = by_pickup_borough(inputs.trips(spark, source_dir), inputs.zones(spark, source_dir), [row_count("count")])
    return _busiest_first(df, "count")


TRIPS_PICKUPS_BY_BOROUGH_SQL = (
    f"SELECT pickup_borough, COUNT(*) AS count FROM {DUCK_PICKUP_BOROUGH} "
    "GROUP BY 1 ORDER BY count DESC, pickup_borough NULLS LAST"
)


def trips_dropoffs_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per dropoff borough, busiest first."""
    df = by_pickup_borough(
        inputs.trips(spark, source_dir),
        inputs.zones(spark, source_dir),
        [row_count("count")],
        role="dropoff",
        fact_key="DOLocationID",
    )
    return _busiest_first(df, "count", "dropoff_borough")


TRIPS_DROPOFFS_BY_BOROUGH_SQL = (
    "SELECT z.Borough AS dropoff_borough, COUNT(*) AS count FROM trips t "
    "LEFT JOIN zones z ON t.DOLocationID = z.LocationID "
    "GROUP BY 1 ORDER BY count DESC, dropoff_borough NULLS LAST"
)


def trips_weekday_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per (pickup borough, weekday name); a null pickup counts as Saturday."""
    trips = inputs.trips(spark, source_dir).withColumn("day_name", day_name(F.dayofweek(PICKUP)))
    return by_pickup_borough(trips, inputs.zones(spark, source_dir), [row_count("count")], keys=["day_name"])


TRIPS_WEEKDAY_BY_BOROUGH_SQL = (
    f"SELECT pickup_borough, {DUCK_DAY_NAME.format(dow=DUCK_DOW)} AS day_name, COUNT(*) AS count "
    f"FROM {DUCK_PICKUP_BOROUGH} GROUP BY 1, 2"
)


def trips_top_weekdays_by_borough(
    spark: SparkSession, source_dir: str, boroughs: Sequence[str] = DEFAULT_RANKED_BOROUGHS, k: int = 3
) -> DataFrame:
    """The ``k`` busiest weekdays in each listed pickup borough."""
    counts = trips_weekday_by_borough(spark, source_dir).where(F.col("pickup_borough").isin(list(boroughs)))
    ranked = top_k_per_group(counts, ["pickup_borough"], [F.desc("count"), F.asc("day_name")], k)
    return ranked.select("pickup_borough", "day_name", "count", "rank").orderBy("pickup_borough", "rank")


TRIPS_TOP_WEEKDAYS_BY_BOROUGH_SQL = f"""
WITH c AS ({TRIPS_WEEKDAY_BY_BOROUGH_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough ORDER BY count DESC, day_name) AS INTEGER) AS rank
      FROM c WHERE pickup_borough IN ('Corvale', 'Dunmarsh', 'Ebbridge', 'Fallowmere'))
SELECT pickup_borough, day_name, count, rank FROM r WHERE rank <= 3 ORDER BY pickup_borough, rank
"""


def trips_distance_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean positive distance per pickup borough, longest first."""
    trips = inputs.trips(spark, source_dir).where(F.col("trip_distance") > 0)
    df = by_pickup_borough(
        trips, inputs.zones(spark, source_dir), [mean_of("avg_distance", F.col("trip_distance")), row_count("trips")]
    )
    return _busiest_first(df, "avg_distance")


TRIPS_DISTANCE_BY_BOROUGH_SQL = (
    f"SELECT pickup_borough, {duck_mean('trip_distance')} AS avg_distance, COUNT(*) AS trips "
    f"FROM {DUCK_PICKUP_BOROUGH} WHERE trip_distance > 0 GROUP BY 1 "
    "ORDER BY avg_distance DESC, pickup_borough NULLS LAST"
)


def trips_fare_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean positive total amount per pickup borough, highest first."""
    trips = inputs.trips(spark, source_dir).where(F.col("total_amount") > 0)
    df = by_pickup_borough(
        trips, inputs.zones(spark, source_dir), [mean_of("avg_fare", F.col("total_amount")), row_count("trips")]
    )
    return _busiest_first(df, "avg_fare")


TRIPS_FARE_BY_BOROUGH_SQL = (
    f"SELECT pickup_borough, {duck_mean('total_amount')} AS avg_fare, COUNT(*) AS trips "
    f"FROM {DUCK_PICKUP_BOROUGH} WHERE total_amount > 0 GROUP BY 1 "
    "ORDER BY avg_fare DESC, pickup_borough NULLS LAST"
)


def trips_tip_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean non-negative tip per pickup borough, highest first."""
    trips = inputs.trips(spark, source_dir).where(F.col("tip_amount") >= 0)
    df = by_pickup_borough(
        trips, inputs.zones(spark, source_dir), [mean_of("avg_tip", F.col("tip_amount")), row_count("trips")]
    )
    return _busiest_first(df, "avg_tip")


TRIPS_TIP_BY_BOROUGH_SQL = (
    f"SELECT pickup_borough, {duck_mean('tip_amount')} AS avg_tip, COUNT(*) AS trips "
    f"FROM {DUCK_PICKUP_BOROUGH} WHERE tip_amount >= 0 GROUP BY 1 "
    "ORDER BY avg_tip DESC, pickup_borough NULLS LAST"
)


def trips_daily_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per (pickup date, pickup borough)."""
    trips = inputs.trips(spark, source_dir).withColumn("pickup_date", F.to_date(PICKUP))
    df = by_pickup_borough(trips, inputs.zones(spark, source_dir), [row_count("count")], keys=["pickup_date"])
    return df.select("pickup_date", "pickup_borough", "count")


TRIPS_DAILY_BY_BOROUGH_SQL = (
    "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_borough, COUNT(*) AS count "
    f"FROM {DUCK_PICKUP_BOROUGH} GROUP BY 1, 2"
)


def trips_period_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per (pickup borough, time-of-day period)."""
    trips = inputs.trips(spark, source_dir).withColumn("time_period", time_period(F.hour(PICKUP)))
    return by_pickup_borough(trips, inputs.zones(spark, source_dir), [row_count("count")], keys=["time_period"])


TRIPS_PERIOD_BY_BOROUGH_SQL = (
    f"SELECT pickup_borough, {DUCK_PERIOD.format(h='hour(tpep_pickup_datetime)')} AS time_period, "
    f"COUNT(*) AS count FROM {DUCK_PICKUP_BOROUGH} GROUP BY 1, 2"
)


def outlier_measures() -> list[Measure]:
    return [
        row_count("trips"),
        count_where("over_100_miles", F.col("trip_distance") > 100),
        count_where("over_3_hours", duration_minutes() > 180),
        count_where("over_500_total", F.col("total_amount") > 500),
        count_where("over_6_passengers", F.col("passenger_count") > 6),
    ]


def trips_outliers_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlier counts per pickup borough."""
    return by_pickup_borough(inputs.trips(spark, source_dir), inputs.zones(spark, source_dir), outlier_measures())


TRIPS_OUTLIERS_BY_BOROUGH_SQL = (
    "SELECT pickup_borough, COUNT(*) AS trips, "
    "COUNT(*) FILTER (WHERE trip_distance > 100) AS over_100_miles, "
    f"COUNT(*) FILTER (WHERE {DUCK_DURATION} > 180) AS over_3_hours, "
    "COUNT(*) FILTER (WHERE total_amount > 500) AS over_500_total, "
    "COUNT(*) FILTER (WHERE passenger_count > 6) AS over_6_passengers "
    f"FROM {DUCK_PICKUP_BOROUGH} GROUP BY 1"
)


def trips_top_dropoff_zones_per_borough(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """For each known pickup borough, the ``k`` dropoff zone ids with most trips."""
    zones = inputs.zones(spark, source_dir)
    pairs = inputs.trips(spark, source_dir).groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    per_borough = (
        lookup(pairs, zones, "LocationID", {"pickup": "PULocationID"}, BOROUGH)
        .where(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "DOLocationID")
        .agg(F.sum("n").alias("count"))
    )
    ranked = top_k_per_group(per_borough, ["pickup_borough"], [F.desc("count"), F.asc("DOLocationID")], k)
    named = lookup(ranked, zones, "LocationID", {"dropoff": "DOLocationID"}, ZONE)
    return named.select(
        "pickup_borough", "rank", "DOLocationID", "dropoff_zone", F.col("count").cast("long").alias("count")
    ).orderBy("pickup_borough", "rank")


TRIPS_TOP_DROPOFF_ZONES_PER_BOROUGH_SQL = f"""
WITH c AS (SELECT pickup_borough, DOLocationID, COUNT(*) AS count FROM {DUCK_PICKUP_BOROUGH}
           WHERE pickup_borough IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough ORDER BY count DESC, DOLocationID) AS INTEGER) AS rank FROM c)
SELECT r.pickup_borough, r.rank, r.DOLocationID, z.Zone AS dropoff_zone, r.count
FROM r LEFT JOIN zones z ON r.DOLocationID = z.LocationID WHERE r.rank <= 3
ORDER BY r.pickup_borough, r.rank
"""


def trips_top_pickup_zones(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone ids with most trips, with names and share of all trips."""
    trips = inputs.trips(spark, source_dir)
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    best = top_k(counts, [F.desc("count"), F.asc("PULocationID")], k)
    ranked = top_k_per_group(best.withColumn("__all", F.lit(0)), ["__all"], [F.desc("count"), F.asc("PULocationID")], k)
    named = lookup(ranked, inputs.zones(spark, source_dir), "LocationID", {"pickup": "PULocationID"}, {"Zone": "zone", "Borough": "borough"})
    return named.select(
        "rank",
        "PULocationID",
        F.col("pickup_zone").alias("zone"),
        F.col("pickup_borough").alias("borough"),
        "count",
        (F.col("count") / total).alias("share"),
    ).orderBy("rank")


TRIPS_TOP_PICKUP_ZONES_SQL = """
WITH c AS (SELECT PULocationID, COUNT(*) AS count FROM trips GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, PULocationID) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.PULocationID, z.Zone AS zone, z.Borough AS borough, r.count,
       r.count / (SELECT COUNT(*) FROM trips) AS share
FROM r LEFT JOIN zones z ON r.PULocationID = z.LocationID WHERE r.rank <= 10 ORDER BY r.rank
"""


def trips_top_zone_routes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest zone-to-zone routes with names, count and means."""
    routes = inputs.trips(spark, source_dir).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_fare"),
    )
    best = top_k(routes, [F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID")], k)
    named = lookup(
        best, inputs.zones(spark, source_dir), "LocationID", {"pickup": "PULocationID", "dropoff": "DOLocationID"}, ZONE
    )
    return named.select(
        "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "avg_distance", "avg_fare"
    ).orderBy(F.desc("trips"), "PULocationID", "DOLocationID")


TRIPS_TOP_ZONE_ROUTES_SQL = f"""
WITH r AS (SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
                  {duck_mean('trip_distance')} AS avg_distance, {duck_mean('total_amount')} AS avg_fare
           FROM trips GROUP BY 1, 2 ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20)
SELECT r.PULocationID, r.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone,
       r.trips, r.avg_distance, r.avg_fare
FROM r LEFT JOIN zones p ON r.PULocationID = p.LocationID LEFT JOIN zones d ON r.DOLocationID = d.LocationID
ORDER BY r.trips DESC, r.PULocationID, r.DOLocationID
"""


def trips_fare_extremes_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest and the lowest total-amount trip with its boroughs.

    One pass picks both extremes by storage position (ties go to the lowest
    trip id); only the two chosen rows get their id and boroughs.
    """
    source = inputs.trips(spark, source_dir)
    trips = positioned_rows(source).where(F.col("total_amount").isNotNull())
    position = [c for c in trips.columns if c not in source.columns]

    def pick(value: Column) -> Column:
        return F.min(F.struct(value.alias("v"), *position, "total_amount", "PULocationID", "DOLocationID"))

    best = trips.agg(pick(-F.col("total_amount")).alias("hi"), pick(F.col("total_amount")).alias("lo"))
    fields = [*position, "total_amount", "PULocationID", "DOLocationID"]
    rows = best.select(
        F.inline(
            F.array(
                F.struct(F.lit("highest").alias("kind"), *[F.col(f"hi.{f}").alias(f) for f in fields]),
                F.struct(F.lit("lowest").alias("kind"), *[F.col(f"lo.{f}").alias(f) for f in fields]),
            )
        )
    ).where(F.col("total_amount").isNotNull())
    with_ids = attach_ids(source, rows)
    named = lookup(
        with_ids, inputs.zones(spark, source_dir), "LocationID", {"pickup": "PULocationID", "dropoff": "DOLocationID"}, BOROUGH
    )
    return named.select("kind", "trip_id", "total_amount", "pickup_borough", "dropoff_borough")


def trip_chart_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard series: trips per hour, trips per weekday, mean fare per borough.

    All three series come from one scan and one shuffle of the trips:
    grouping sets aggregate by pickup hour, by weekday and by pickup zone at
    once. The zone rows then get their borough and every series is finished
    in one small re-aggregation of those few hundred rows.
    """
    trips = inputs.trips(spark, source_dir).select(
        F.hour(PICKUP).alias("hour"),
        F.dayofweek(PICKUP).alias("dow"),
        "PULocationID",
        F.col(PICKUP).isNotNull().alias("has_pickup"),
        F.when(F.col("total_amount") > 0, F.col("total_amount")).alias("fare"),
    )
    fare = mean_of("value", F.col("fare"))
    sets = trips.groupingSets([["hour"], ["dow"], ["PULocationID"]], "hour", "dow", "PULocationID").agg(
        F.count_if("has_pickup").alias("n"), *fare.partial_aggs(), F.grouping_id().alias("gid")
    )
    # grouping_id bits follow (hour, dow, PULocationID): 3 = by hour, 5 = by weekday, 6 = by zone.
    gid = F.col("gid")
    kept = sets.where(
        ((gid == 3) & F.col("hour").isNotNull())
        | ((gid == 5) & F.col("dow").isNotNull())
        | ((gid == 6) & (F.col("value__c") > 0))
    )
    named = lookup(kept, inputs.zones(spark, source_dir), "LocationID", {"pickup": "PULocationID"}, BOROUGH)
    keyed = named.select(
        F.when(gid == 3, "hourly").when(gid == 5, "weekly").otherwise("fare_by_borough").alias("feed"),
        F.when(gid == 3, F.col("hour")).when(gid == 5, F.col("dow")).alias("key"),
        F.when(gid == 3, F.col("hour").cast("string"))
        .when(gid == 5, day_name(F.col("dow")))
        .otherwise(F.col("pickup_borough"))
        .alias("label"),
        "n",
        *[F.col(c) for c in sets.columns if c.startswith("value__")],
    )
    merged = keyed.groupBy("feed", "key", "label").agg(F.sum("n").alias("n"), *fare.merge_aggs())
    is_fare = F.col("feed") == "fare_by_borough"
    valued = merged.select("feed", "key", "label", F.when(is_fare, fare.final).otherwise(F.col("n").cast("double")).alias("value"))
    # The window covers at most one row per borough, weekday or hour.
    rank = F.row_number().over(Window.partitionBy("feed").orderBy(F.desc("value"), F.asc_nulls_last("label")))
    return valued.select(
        "feed", F.when(is_fare, rank).otherwise(F.col("key")).alias("position"), "label", "value"
    ).orderBy("feed", "position")


TRIP_CHART_FEEDS_SQL = f"""
SELECT 'hourly' AS feed, {DUCK_HOUR} AS position, CAST({DUCK_HOUR} AS VARCHAR) AS label,
       CAST(COUNT(*) AS DOUBLE) AS value
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'weekly', {DUCK_DOW}, {DUCK_DAY_NAME.format(dow=DUCK_DOW)}, CAST(COUNT(*) AS DOUBLE)
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'fare_by_borough',
       CAST(row_number() OVER (ORDER BY value DESC, pickup_borough NULLS LAST) AS INTEGER),
       pickup_borough, value
FROM (SELECT pickup_borough, {duck_mean('total_amount')} AS value FROM {DUCK_PICKUP_BOROUGH}
      WHERE total_amount > 0 GROUP BY 1)
ORDER BY 1, 2
"""


def trips_revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough, zone and date, with the subtotals of each level.

    ``level`` counts the grouping columns in use: 3 for a date, 0 for everything. Trips are
    summed up by zone and date before the boroughs are looked up.
    """
    by_date = inputs.trips(spark, source_dir).groupBy(
        F.col("PULocationID").alias("zone_id"), F.to_date("tpep_pickup_datetime").alias("pickup_date")
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    boroughs = inputs.zones(spark, source_dir).select(F.col("LocationID").alias("zone_id"), F.col("Borough").alias("pickup_borough"))
    levels = by_date.join(boroughs, "zone_id", "left").rollup("pickup_borough", "zone_id", "pickup_date").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.sum("trips").alias("trips"),
        F.round(F.sum("revenue"), 2).alias("revenue"),
    )
    return levels.select("level", "pickup_borough", "zone_id", "pickup_date", "trips", "revenue")


TRIPS_REVENUE_SUBTOTALS_SQL = """
SELECT (3 - bit_count(GROUPING(b, z, d)))::INTEGER AS level, b AS pickup_borough, z AS zone_id, d AS pickup_date,
       COUNT(*) AS trips, ROUND(SUM(total_amount), 2) AS revenue
FROM (SELECT Borough AS b, PULocationID AS z, tpep_pickup_datetime::DATE AS d, total_amount
      FROM trips LEFT JOIN zones ON LocationID = PULocationID)
GROUP BY ROLLUP (b, z, d)
"""

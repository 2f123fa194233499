"""Reports written in Spark SQL over named views of the tables.

The trips (with their derived time columns) and the zone lookup are
registered as session views ``trips`` and ``zones``; the report text below
is plain Spark SQL, so analysts can run or adapt it in any SQL client
attached to the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.time import with_time_features
from wayfare.plans import inputs
from wayfare.plans.trip_reports import DUCK_DAY_NAME, DUCK_DOW, duck_mean
from wayfare.sources.tables import register_views


def expose_trip_views(spark: SparkSession, source_dir: str) -> None:
    """Register ``trips`` and ``zones`` as named relations for SQL.

    ``trips`` carries the derived time columns (``trip_duration_minutes``,
    ``pickup_date``, ``pickup_hour``, ``time_period``, ``day_of_week``,
    ``day_name``) as plain expressions, so a query that does not use them
    does not compute them. Trip ids live in the prepared trips table
    (:func:`wayfare.plans.trip_jobs.prepare_trips`); attaching them here would
    add a join to every query, which Spark cannot prune.
    """
    trips = with_time_features(inputs.trips(spark, source_dir))
    register_views(spark, trips=trips, zones=inputs.zones(spark, source_dir))


# Passenger statistics over trips with at least one passenger.
PASSENGER_STATS_SQL = """
SELECT AVG(passenger_count) AS avg_passengers,
       CAST(MIN(passenger_count) AS BIGINT) AS min_passengers,
       CAST(MAX(passenger_count) AS BIGINT) AS max_passengers
FROM trips
WHERE passenger_count > 0
"""

# Trips per pickup weekday, busiest first. The view names a null pickup Saturday,
# but its null day_of_week keeps it a group of its own.
BUSIEST_WEEKDAY_SQL = """
SELECT day_name, COUNT(*) AS trips
FROM trips
GROUP BY day_of_week, day_name
ORDER BY trips DESC, day_name
"""

# The ten busiest borough-to-borough routes. Trips are summed up per pair of zones
# first, so that only one row for each pair meets the lookup.
TOP_ROUTES_SQL = """
WITH zone_pairs AS (
  SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
         SUM(trip_distance) AS distance, COUNT(trip_distance) AS distances,
         SUM(total_amount) AS amount, COUNT(total_amount) AS amounts
  FROM trips
  GROUP BY PULocationID, DOLocationID
),
known_zones AS (
  SELECT LocationID, Borough FROM zones WHERE Borough IS NOT NULL
)
SELECT origin.Borough AS pickup_borough, target.Borough AS dropoff_borough,
       SUM(pair.trips) AS trips,
       try_divide(SUM(pair.distance), SUM(pair.distances)) AS avg_distance,
       try_divide(SUM(pair.amount), SUM(pair.amounts)) AS avg_fare
FROM zone_pairs AS pair
INNER JOIN known_zones AS origin ON origin.LocationID = pair.PULocationID
INNER JOIN known_zones AS target ON target.LocationID = pair.DOLocationID
GROUP BY ALL
ORDER BY trips DESC, pickup_borough, dropoff_borough
LIMIT 10
"""


def sql_passenger_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, min and max passenger count over trips with passengers."""
    expose_trip_views(spark, source_dir)
    return spark.sql(PASSENGER_STATS_SQL)


def sql_busiest_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per weekday, busiest first (totals over the month)."""
    expose_trip_views(spark, source_dir)
    return spark.sql(BUSIEST_WEEKDAY_SQL)


def sql_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest borough-to-borough routes."""
    expose_trip_views(spark, source_dir)
    return spark.sql(TOP_ROUTES_SQL)


PASSENGER_STATS_CHECK_SQL = f"""
SELECT {duck_mean('passenger_count')} AS avg_passengers,
       CAST(MIN(passenger_count) AS BIGINT) AS min_passengers,
       CAST(MAX(passenger_count) AS BIGINT) AS max_passengers
FROM trips WHERE passenger_count > 0
"""

BUSIEST_WEEKDAY_CHECK_SQL = f"""
SELECT {DUCK_DAY_NAME.format(dow='d')} AS day_name, COUNT(*) AS trips
FROM (SELECT {DUCK_DOW} AS d FROM trips) GROUP BY d ORDER BY trips DESC, day_name
"""

TOP_ROUTES_CHECK_SQL = f"""
SELECT pu.Borough AS pickup_borough, dz.Borough AS dropoff_borough, COUNT(*) AS trips,
       {duck_mean('t.trip_distance')} AS avg_distance, {duck_mean('t.total_amount')} AS avg_fare
FROM trips t JOIN zones pu ON t.PULocationID = pu.LocationID JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE pu.Borough IS NOT NULL AND dz.Borough IS NOT NULL
GROUP BY 1, 2 ORDER BY trips DESC, pickup_borough, dropoff_borough LIMIT 10
"""

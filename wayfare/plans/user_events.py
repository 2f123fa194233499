"""What users do one step after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.timeline import nearest_marks
from wayfare.sources.tables import read_table


def paths_between(events: DataFrame, first: str = "view", last: str = "purchase", without: str = "error") -> DataFrame:
    """Events of type ``first`` after which the same user came to ``last`` with no ``without`` up to then.

    The next ``last`` must be later; a ``without`` at either end's time counts as between.
    Returns each such event's event_id, user_id and ts with the time it led to.
    """
    marks = events.select(
        F.col("user_id").alias("user"),
        F.col("ts").alias("moment"),
        (F.col("event_type") == last).alias("reached"),
        (F.col("event_type") == without).alias("hindered"),
    ).dropna()
    ahead = nearest_marks(marks, ["user"], "moment", {"reached": False, "hindered": True}, later=True)
    free = F.col("hindered").isNull() | (F.col("hindered") > F.col("reached"))
    starts = events.where(F.col("event_type") == first)
    found = starts.join(ahead.where("reached is not null").where(free), (F.col("user_id") == F.col("user")) & (F.col("ts") == F.col("moment")))
    return found.select("event_id", "user_id", "ts", "reached")


def user_paths_to_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views that led to a purchase without an error on the way."""
    return paths_between(read_table(spark, source_dir, "events")).toDF("view_id", "user_id", "view_ts", "purchase_ts")


USER_PATHS_TO_PURCHASE_SQL = """
WITH purchases AS (SELECT DISTINCT user_id, ts AS purchase_ts FROM events WHERE event_type = 'purchase' AND ts IS NOT NULL),
views AS (SELECT * FROM events WHERE event_type = 'view' AND ts IS NOT NULL),
led AS (SELECT event_id AS view_id, views.user_id, ts AS view_ts, purchase_ts
        FROM views ASOF JOIN purchases ON views.user_id = purchases.user_id AND ts < purchase_ts)
SELECT * FROM led WHERE NOT EXISTS (
  SELECT 1 FROM events WHERE event_type = 'error' AND events.user_id = led.user_id AND ts BETWEEN view_ts AND purchase_ts)
"""

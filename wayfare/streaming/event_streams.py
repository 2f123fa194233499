"""Streams of user events: sessions, and clicks with the purchases that follow.

Progress is kept in checkpoints, so a stream goes on where it stopped. Events may arrive
late and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from wayfare.sources.tables import EVENTS_SCHEMA
from wayfare.storage import is_directory
from wayfare.streaming.sinks import file_stream, read_latest, start, table_stream_source, update_log
from wayfare.workspace import run_path

PAUSE_SECONDS = 4 * 3600

ACTIVITY_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("block", LongType()),
        StructField("first_ts", TimestampNTZType()),
        StructField("last_ts", TimestampNTZType()),
        StructField("events", LongType()),
    ]
)

PAIRS_SCHEMA = "click_id long, user_id long, click_ts timestamp_ntz, purchase_id long, purchase_ts timestamp_ntz, purchase_value double"
CLICKS_SCHEMA = "click_id long, user_id long, click_ts timestamp_ntz"


def track_activity(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    pause: int = PAUSE_SECONDS,
    max_files_per_trigger: int = 16,
    every: str | None = None,
) -> StreamingQuery | None:
    """Keep a running summary of each user's events per block of ``pause`` seconds.

    Two events in one block are never more than the pause apart, so first and last time and
    number are all that sessions need to know of it, in whatever order events arrive. Busy
    users' events are summed up before they are shuffled. Read with :func:`read_sessions`.
    """
    events = file_stream(spark, landing, EVENTS_SCHEMA, file_glob, max_files_per_trigger).where("user_id is not null and ts is not null")
    blocks = events.groupBy("user_id", F.floor(F.unix_timestamp("ts") / pause).alias("block")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("events")
    )
    return update_log(blocks, output, checkpoint, every=every)


def read_sessions(spark: SparkSession, output: str, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Sessions so far: user_id, session_start, session_end, events and ``closed``.

    A session is closed once the newest event of the stream is more than the pause after its
    end. A late event that belongs to it, or joins it to another, still corrects it.
    """
    blocks = read_latest(spark, output, ["user_id", "block"], ["first_ts", "last_ts", "events"], ACTIVITY_SCHEMA)
    of_user = Window.partitionBy("user_id").orderBy("block")
    begins = F.col("first_ts") > F.timestamp_add("SECOND", F.lit(pause), F.lag("last_ts").over(of_user))
    numbered = blocks.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("session", F.sum("begins").over(of_user))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("events").alias("events")
    )
    newest = blocks.agg(F.max("last_ts").alias("newest"))
    closed = F.col("newest") > F.timestamp_add("SECOND", F.lit(pause), F.col("session_end"))
    return sessions.join(F.broadcast(newest)).select("user_id", "session_start", "session_end", "events", closed.alias("closed"))


def stream_user_sessions(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Each user's sessions, parted by pauses of over four hours; open ones are included."""
    run = progress or run_path(spark, "user_sessions")
    landing, glob = table_stream_source(spark, source_dir, "events")
    track_activity(spark, landing, f"{run}/log", f"{run}/checkpoint", glob)
    return read_sessions(spark, f"{run}/log").drop("closed")


STREAM_USER_SESSIONS_SQL = """
WITH known AS (SELECT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts > LAG(ts) OVER w + INTERVAL 4 HOUR, true)::INT AS begins FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events FROM numbered GROUP BY user_id, session
"""


def match_purchases(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    lateness: str | None = None,
    max_files_per_trigger: int = 16,
    every: str | None = None,
) -> list[StreamingQuery | None]:
    """Match clicks with the same user's purchases of the next 24 hours, while both arrive.

    Appends to ``<output>/pairs``, and every click to ``<output>/clicks``; read both with
    :func:`read_purchases`. All events are remembered, so that none comes too late. With
    ``lateness`` (as in "2 days") those are forgotten that are further behind the newest one.
    """

    def arriving(kind: str, clock: str) -> DataFrame:
        events = file_stream(spark, landing, EVENTS_SCHEMA, file_glob, max_files_per_trigger).where(F.col("event_type") == kind)
        if lateness is None:
            return events
        # Watermarks need an instant; the wall-clock time read as UTC is one.
        return events.withColumn(clock, F.timestamp_seconds(F.unix_timestamp("ts"))).withWatermark(clock, lateness)

    names = [F.col("event_id").alias("click_id"), "user_id", F.col("ts").alias("click_ts")]
    clocks = ["click_clock"] if lateness else [], ["purchase_clock"] if lateness else []
    clicks = arriving("click", "click_clock").select(*names, F.to_date("ts").alias("day"), *clocks[0])
    purchases = arriving("purchase", "purchase_clock").select(
        F.col("event_id").alias("purchase_id"),
        F.col("user_id").alias("buyer"),
        F.col("ts").alias("purchase_ts"),
        F.col("value").alias("purchase_value"),
        # Clicks of that day and the day before are near enough. The day in the key splits busy users.
        F.explode(F.array(F.to_date("ts"), F.date_sub(F.to_date("ts"), 1))).alias("click_day"),
        *clocks[1],
    )
    within = (F.col("purchase_ts") >= F.col("click_ts")) & (F.col("purchase_ts") <= F.timestamp_add("HOUR", F.lit(24), "click_ts"))
    if lateness:
        within &= F.expr("purchase_clock between click_clock and click_clock + interval 86401 seconds")
    pairs = clicks.join(purchases, (F.col("user_id") == F.col("buyer")) & (F.col("day") == F.col("click_day")) & within)
    pairs = pairs.select("click_id", "user_id", "click_ts", "purchase_id", "purchase_ts", "purchase_value")
    every_click = file_stream(spark, landing, EVENTS_SCHEMA, file_glob, max_files_per_trigger).where("event_type = 'click'").select(*names)
    return [
        start(rows.writeStream.format("parquet").option("path", f"{output}/{name}"), f"{checkpoint}/{name}", None, every)
        for name, rows in (("pairs", pairs), ("clicks", every_click))
    ]


def read_purchases(spark: SparkSession, output: str) -> DataFrame:
    """Each click with each of its purchases so far; once without any if it has none."""

    def written(name: str, schema: str) -> DataFrame:
        if not is_directory(spark, f"{output}/{name}"):  # nothing has arrived yet
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{output}/{name}")

    pairs, clicks = written("pairs", PAIRS_SCHEMA), written("clicks", CLICKS_SCHEMA)
    alone = clicks.join(pairs.select(*clicks.columns).distinct(), clicks.columns, "left_anti")
    return pairs.unionByName(alone, allowMissingColumns=True)


def stream_click_purchases(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Clicks with the purchases that the same user made within a day, and clicks without one."""
    run = progress or run_path(spark, "click_purchases")
    landing, glob = table_stream_source(spark, source_dir, "events")
    match_purchases(spark, landing, run, f"{run}/checkpoint", glob)
    return read_purchases(spark, run)


STREAM_CLICK_PURCHASES_SQL = """
SELECT c.event_id AS click_id, c.user_id, c.ts AS click_ts, p.event_id AS purchase_id, p.ts AS purchase_ts, p.value AS purchase_value
FROM (SELECT * FROM events WHERE event_type = 'click') c LEFT JOIN (SELECT * FROM events WHERE event_type = 'purchase') p
  ON c.user_id = p.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
"""

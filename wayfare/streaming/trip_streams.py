"""Streaming jobs over trip files: ingest and running counts.

Each job reads Parquet files as they arrive with a declared schema, keeps
its progress in a checkpoint folder, and writes through an idempotent sink,
so a stop and restart neither loses nor repeats rows. The ``stream_*``
functions run a job over everything currently in ``source_dir`` and return
the final result table. Given a ``progress`` folder, they keep checkpoint and
counts there, and a later call goes on with the files that arrived since. The
lower-level functions take explicit landing, output and checkpoint paths for
long-running use.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from wayfare.functions.time import PICKUP, with_time_features
from wayfare.operators.ids import compose_id
from wayfare.plans import inputs
from wayfare.plans.trip_reports import invalid_rules
from wayfare.plans.trip_routes import next_month
from wayfare.sources.tables import TRIPS_SCHEMA
from wayfare.storage import read_batches, write_batch_attempt
from wayfare.streaming.sinks import BATCH_COLUMN, file_stream, read_latest, start, table_stream_source, update_log
from wayfare.workspace import run_path


# Rows of the ingested table: the prepared trips' columns.
INGESTED_SCHEMA = StructType(
    [StructField("trip_id", LongType())]
    + list(TRIPS_SCHEMA.fields)
    + [
        StructField("trip_duration_minutes", DoubleType()),
        StructField("pickup_date", DateType()),
        StructField("pickup_hour", IntegerType()),
        StructField("time_period", StringType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
    ]
)

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("PULocationID", IntegerType()),
        StructField("count", LongType()),
    ]
)

# Trip ids of streamed rows: batch_id << 40 | file rank in batch << 32 | row in file.
FILES_PER_BATCH_LIMIT = 256
_ROW_BITS = 32
_FILE_BITS = 8


def _trip_stream(spark: SparkSession, landing: str, file_glob: str | None, with_position: bool = False, max_files: int = 16):
    return file_stream(spark, landing, TRIPS_SCHEMA, file_glob, max_files, with_position)


def _table_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trips table of ``source_dir`` read as a stream."""
    return _trip_stream(spark, *table_stream_source(spark, source_dir, "trips"))


def ingest_batch(output: str):
    """foreachBatch function appending one batch of raw trips as prepared rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= 1 << (63 - _FILE_BITS - _ROW_BITS):
            raise RuntimeError("batch id exceeds the trip id layout")
        # The batch is read twice (its file list, then its rows); keep it.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        files = batch.select("__source_file").distinct()
        ranked = files.withColumn("__file_rank", F.row_number().over(Window.orderBy("__source_file")) - 1)
        rows = batch.join(F.broadcast(ranked), "__source_file")
        rank = F.when(F.col("__file_rank") < FILES_PER_BATCH_LIMIT, F.col("__file_rank")).otherwise(
            F.raise_error(F.lit(f"more than {FILES_PER_BATCH_LIMIT} files in one batch"))
        )
        in_batch = compose_id(rank, F.col("__source_row"), _ROW_BITS)
        trip_id = F.lit(batch_id).cast("long") * F.lit(1 << (_FILE_BITS + _ROW_BITS)) + in_batch
        prepared = with_time_features(
            rows.select(trip_id.alias("trip_id"), *[F.col(f.name) for f in TRIPS_SCHEMA.fields])
        )
        write_batch_attempt(prepared, output, batch_id)
        batch.unpersist()

    return write


def ingest_trips(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = 16,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append trip files arriving in ``landing`` to the prepared table at ``output``.

    Runs over what has arrived and returns, or with ``every`` keeps running
    on that trigger interval and returns the query.
    """
    if max_files_per_trigger > FILES_PER_BATCH_LIMIT:
        raise ValueError(f"at most {FILES_PER_BATCH_LIMIT} files per trigger")
    stream = _trip_stream(spark, landing, file_glob, with_position=True, max_files=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ingest_batch(output))
    return start(writer, checkpoint, None, every)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The prepared trips table written by :func:`ingest_trips`."""
    return read_batches(spark, output, INGESTED_SCHEMA).drop(BATCH_COLUMN)


def stream_trip_ingest(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Ingest the trips table as a stream and return the prepared rows."""
    run = progress or run_path(spark, "trip_ingest")
    landing, glob = table_stream_source(spark, source_dir, "trips")
    ingest_trips(spark, landing, f"{run}/table", f"{run}/checkpoint", file_glob=glob)
    return read_ingested(spark, f"{run}/table")


def _running(spark: SparkSession, aggregated: DataFrame, progress: str | None, name: str, keys, values) -> DataFrame:
    run = progress or run_path(spark, name)
    update_log(aggregated, f"{run}/log", f"{run}/checkpoint")
    return read_latest(spark, f"{run}/log", keys, values, aggregated.schema)


def stream_trips_by_hour(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Running trip counts per pickup hour."""
    counts = _table_stream(spark, source_dir).groupBy(F.hour(PICKUP).alias("pickup_hour")).count()
    return _running(spark, counts, progress, "trips_by_hour", ["pickup_hour"], ["count"]).orderBy(F.asc_nulls_first("pickup_hour"))


def stream_pickups_by_borough(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Running trip counts per pickup borough (stream-static lookup join)."""
    zones = inputs.zones(spark, source_dir).select(
        F.col("LocationID").alias("__zone"), F.col("Borough").alias("pickup_borough")
    )
    trips = _table_stream(spark, source_dir)
    joined = trips.join(zones, trips["PULocationID"] == zones["__zone"], "left")
    counts = joined.groupBy("pickup_borough").count()
    return _running(spark, counts, progress, "pickups_by_borough", ["pickup_borough"], ["count"]).orderBy(
        F.desc("count"), F.asc_nulls_last("pickup_borough")
    )


def stream_invalid_counts(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Running counts of zero-passenger, zero-distance and negative-fare trips."""
    rules = invalid_rules()
    counts = _table_stream(spark, source_dir).agg(*[F.count_if(p).alias(n) for n, p in rules])
    names = [n for n, _ in rules]
    latest = _running(spark, counts, progress, "invalid_counts", [], names)
    return latest.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def stream_daily_borough_windows(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Trips per pickup borough in daily event-time windows; nothing dropped as late."""
    zones = inputs.zones(spark, source_dir).select(
        F.col("LocationID").alias("__zone"), F.col("Borough").alias("pickup_borough")
    )
    trips = _table_stream(spark, source_dir).where(F.col(PICKUP).isNotNull())
    joined = trips.join(zones, trips["PULocationID"] == zones["__zone"], "left")
    counts = joined.groupBy(F.window(PICKUP, "1 day").alias("w"), "pickup_borough").count().select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pickup_borough", "count"
    )
    latest = _running(
        spark, counts, progress, "daily_borough_windows", ["window_start", "pickup_borough"], ["window_end", "count"]
    )
    return latest.select("window_start", "window_end", "pickup_borough", "count").orderBy(
        "window_start", F.asc_nulls_last("pickup_borough")
    )


def wall_clock(instant):
    """The wall-clock (TIMESTAMP_NTZ) value of an instant taken as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)


def hourly_zone_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    before: dt.datetime,
    file_glob: str | None = None,
    lateness: str = "1 hour",
    max_files_per_trigger: int = 16,
    every: str | None = None,
) -> StreamingQuery | None:
    """Hourly pickups per zone; read them with :func:`read_hourly_counts`.

    Rows whose pickup is more than ``lateness`` behind the newest pickup seen in
    earlier batches are dropped as late. Pickups from ``before`` on are mistyped
    dates, which would push the watermark past every real row;
    :func:`misdated_pickups` keeps those. Hours still open are part of the result.
    """
    trips = _trip_stream(spark, landing, file_glob, max_files=max_files_per_trigger)
    trips = trips.where(F.col(PICKUP) < F.lit(before).cast("timestamp_ntz"))
    # Watermarks need an instant; the wall-clock pickup read as UTC is one,
    # and hourly windows on it are the wall-clock hours.
    event = F.timestamp_seconds(F.unix_timestamp(PICKUP))
    hours = trips.withColumn("__event", event).withWatermark("__event", lateness)
    counts = hours.groupBy(F.window("__event", "1 hour").alias("w"), "PULocationID").count()
    counts = counts.select(
        wall_clock(F.col("w.start")).alias("window_start"), wall_clock(F.col("w.end")).alias("window_end"), "PULocationID", "count"
    )
    return update_log(counts, output, checkpoint, every=every)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of every hour and zone that :func:`hourly_zone_counts` has seen."""
    return read_latest(spark, output, ["window_start", "window_end", "PULocationID"], ["count"], HOURLY_SCHEMA)


def misdated_pickups(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    before: dt.datetime,
    file_glob: str | None = None,
    max_files_per_trigger: int = 16,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append trips that :func:`hourly_zone_counts` can't place to ``output``: those from ``before`` on, or without pickup."""
    trips = _trip_stream(spark, landing, file_glob, max_files=max_files_per_trigger)
    trips = trips.where(F.col(PICKUP).isNull() | (F.col(PICKUP) >= F.lit(before).cast("timestamp_ntz")))
    writer = trips.writeStream.outputMode("append").format("parquet").option("path", output)
    return start(writer, checkpoint, None, every)


def stream_hourly_zone_watermark(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Hourly pickup counts per zone under a one-hour watermark.

    Pickups after the month that most trips fall in are kept in a table of their own
    next to the result (``misdated``) rather than in any window.
    """
    run = progress or run_path(spark, "hourly_zone_watermark")
    landing, glob = table_stream_source(spark, source_dir, "trips")
    after = next_month(inputs.trips(spark, source_dir)) or dt.date.max
    before = dt.datetime.combine(after, dt.time())
    hourly_zone_counts(spark, landing, f"{run}/log", f"{run}/checkpoint", before, glob)
    misdated_pickups(spark, landing, f"{run}/misdated", f"{run}/misdated_checkpoint", before, glob)
    return read_hourly_counts(spark, f"{run}/log").orderBy("window_start", "PULocationID")

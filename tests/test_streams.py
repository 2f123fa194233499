"""Streams: equal to their batch reports, and restartable without loss or repeats."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from wayfare.plans import borough_reports as br, trip_jobs
from wayfare.sources.tables import TRIPS_SCHEMA
from wayfare.streaming import trip_streams as st
from wayfare.streaming import word_streams as ws


def _land(spark, source_dir, landing, parts, which):
    """Write a share of the trips table as separate arriving files."""
    trips = spark.read.parquet(f"{source_dir}/trips.parquet")
    piece = trips.where(F.pmod(F.xxhash64(*trips.columns), F.lit(parts)) == which)
    piece.coalesce(1).write.parquet(f"{landing}/part{which}")


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    for i in range(2):
        _land(spark, small_dir, landing, 3, i)
    st.ingest_trips(spark, f"{landing}/*", out, ck, max_files_per_trigger=1)
    first = st.read_ingested(spark, out).count()
    _land(spark, small_dir, landing, 3, 2)
    st.ingest_trips(spark, f"{landing}/*", out, ck, max_files_per_trigger=1)
    table = st.read_ingested(spark, out)
    raw = spark.read.parquet(f"{small_dir}/trips.parquet")
    assert first < raw.count()
    assert table.count() == raw.count()
    assert table.select("trip_id").distinct().count() == raw.count()
    prepared = trip_jobs.prepare(raw).drop("trip_id")
    assert same_rows(rows_of(table.drop("trip_id")), rows_of(prepared.select(*table.drop("trip_id").columns)))


def test_watermark_drops_rows_later_than_allowed(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"

    def trip(pickup):
        return (1, pickup, pickup + dt.timedelta(minutes=5), 1, 1.0, 1, "N", 7, 8, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 0.0)

    def land(name, pickups):
        spark.createDataFrame([trip(p) for p in pickups], TRIPS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        time.sleep(1.1)  # arrival order is file modification order

    base = dt.datetime(2019, 1, 5, 10, 0)
    hour = dt.timedelta(hours=1)
    land("a", [base, base + 3 * hour])
    land("b", [base + 3.5 * hour])
    # Spark drops rows behind the watermark of the batch before; by the third
    # arrival that is 12:00, so the 10:20 pickup is late and the 16:00 one is not.
    land("c", [base + dt.timedelta(minutes=20), base + 6 * hour])
    st.hourly_zone_counts(spark, f"{landing}/*", out, ck, dt.datetime(2019, 2, 1), max_files_per_trigger=1)
    got = {(r["window_start"], r["count"]) for r in st.read_hourly_counts(spark, out).collect()}
    assert (base, 1) in got
    assert (base + 3 * hour, 2) in got
    # The hour still open counts, and only the late row is missing.
    assert (base + 6 * hour, 1) in got and sum(n for _, n in got) == 4


def test_hourly_counts_and_misdated_rows_add_up_to_the_input(spark, small_dir, scratch):
    before = dt.datetime(2080, 1, 1)
    st.hourly_zone_counts(spark, small_dir, f"{scratch}/log", f"{scratch}/c1", before, "trips.parquet")
    st.misdated_pickups(spark, small_dir, f"{scratch}/misdated", f"{scratch}/c2", before, "trips.parquet")
    counted = st.read_hourly_counts(spark, f"{scratch}/log").agg(F.sum("count")).first()[0]
    aside = spark.read.parquet(f"{scratch}/misdated").count()
    assert counted + aside == spark.read.parquet(f"{small_dir}/trips.parquet").count()


def test_stream_lookups_equal_batch_reports(spark, odd_dir):
    assert same_rows(
        rows_of(st.stream_pickups_by_borough(spark, odd_dir)), rows_of(br.trips_pickups_by_borough(spark, odd_dir))
    )
    windows = st.stream_daily_borough_windows(spark, odd_dir)
    assert windows.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 DAY")).count() == 0
    daily = br.trips_daily_by_borough(spark, odd_dir).where(F.col("pickup_date").isNotNull())
    assert same_rows(
        rows_of(windows.select(F.to_date("window_start"), "pickup_borough", "count")), rows_of(daily)
    )


def test_continuous_ingest_picks_up_new_files(spark, small_dir, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    _land(spark, small_dir, landing, 2, 0)
    query = st.ingest_trips(spark, f"{landing}/*", out, ck, every="1 second")
    try:
        query.processAllAvailable()
        _land(spark, small_dir, landing, 2, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    raw = spark.read.parquet(f"{small_dir}/trips.parquet").count()
    table = st.read_ingested(spark, out)
    assert table.count() == raw == table.select("trip_id").distinct().count()


def test_future_dated_pickups_are_kept_aside(spark, scratch):
    landing = f"{scratch}/landing"
    rows = []
    for pickup in (dt.datetime(2019, 1, 5, 10, 0), dt.datetime(2088, 1, 5, 10, 0)):
        rows.append((1, pickup, pickup + dt.timedelta(minutes=5), 1, 1.0, 1, "N", 7, 8, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 0.0))
    # A made-up meter record dated decades ahead, as mistyped years appear in real extracts.
    spark.createDataFrame(rows, TRIPS_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    st.misdated_pickups(spark, f"{landing}/*", f"{scratch}/future", f"{scratch}/ck", dt.datetime(2019, 2, 1))
    kept = spark.read.parquet(f"{scratch}/future").collect()
    assert [r["tpep_pickup_datetime"].year for r in kept] == [2088]


def test_streams_over_empty_tables(spark, scratch):
    from wayfare.sources.tables import BOOK_LINES_SCHEMA, ZONES_SCHEMA

    spark.createDataFrame([], TRIPS_SCHEMA).write.parquet(f"{scratch}/trips.parquet")
    spark.createDataFrame([], ZONES_SCHEMA).write.parquet(f"{scratch}/zones.parquet")
    spark.createDataFrame([], BOOK_LINES_SCHEMA).write.parquet(f"{scratch}/book_lines.parquet")
    assert st.stream_trips_by_hour(spark, scratch).count() == 0
    assert st.stream_trip_ingest(spark, scratch).count() == 0
    assert ws.stream_word_counts(spark, scratch).count() == 0
    assert rows_of(st.stream_invalid_counts(spark, scratch)) == [(0, 0, 0)]

"""Jobs that write tables: ids, reruns, key checks, schema reconciliation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from wayfare.plans import trip_jobs
from wayfare.sources.tables import TRIPS_SCHEMA, ZONES_SCHEMA, read_csv, write_csv
from wayfare.storage import latest_version, read_latest_version


def test_prepared_ids_are_unique_and_last_across_reruns(spark, small_dir, scratch):
    first = trip_jobs.prepare_trips(spark, small_dir, output=scratch)
    ids_first = sorted(r[0] for r in first.select("trip_id").collect())
    raw = spark.read.parquet(f"{small_dir}/trips.parquet").count()
    assert len(ids_first) == raw == len(set(ids_first))
    again = trip_jobs.prepare_trips(spark, small_dir, output=scratch)
    assert sorted(r[0] for r in again.select("trip_id").collect()) == ids_first
    assert again.count() == raw
    # The rerun published a second version; readers of the table see one copy.
    current = read_latest_version(spark, f"{scratch}/trips")
    assert current.count() == raw
    assert len([d for d in os.listdir(f"{scratch}/trips") if d.startswith("version=")]) == 2


def test_prepared_ids_survive_repartitioning(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/trips.parquet")
    a = trip_jobs.prepare(trips).select("trip_id", "tpep_pickup_datetime", "fare_amount")
    b = trip_jobs.prepare(trips).repartition(7).select("trip_id", "tpep_pickup_datetime", "fare_amount")
    assert same_rows(rows_of(a), rows_of(b))


def test_zone_lookup_from_csv_with_declared_types(spark, small_dir, scratch):
    zones = spark.read.parquet(f"{small_dir}/zones.parquet")
    zones.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/zones_csv")
    csv_file = next(f for f in os.listdir(f"{scratch}/zones_csv") if f.endswith(".csv"))
    out = trip_jobs.load_zone_lookup(spark, small_dir, output=f"{scratch}/pub", path=f"{scratch}/zones_csv/{csv_file}")
    assert out.schema == ZONES_SCHEMA or [f.dataType for f in out.schema] == [f.dataType for f in ZONES_SCHEMA]
    assert same_rows(rows_of(out), rows_of(zones))


def test_zone_lookup_rejects_repeated_key_and_publishes_nothing(spark, scratch):
    zones = spark.createDataFrame([(1, "A", "x", "Core"), (1, "B", "y", "Core")], ZONES_SCHEMA)
    zones.write.parquet(f"{scratch}/zones.parquet")
    with pytest.raises(trip_jobs.LookupKeyError):
        trip_jobs.load_zone_lookup(spark, scratch, output=f"{scratch}/pub")
    assert not os.path.exists(f"{scratch}/pub")


def test_enriched_trips_keep_every_row(spark, odd_dir, scratch):
    out = trip_jobs.enrich_trips_zones(spark, odd_dir, output=scratch)
    raw = spark.read.parquet(f"{odd_dir}/trips.parquet")
    assert out.count() == raw.count()
    assert out.columns == raw.columns + ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    missing = out.where(~F.col("PULocationID").isin([r[0] for r in spark.read.parquet(f"{odd_dir}/zones.parquet").select("LocationID").collect()]))
    assert missing.where(F.col("pickup_zone").isNotNull()).count() == 0


def test_combined_extracts_schema_and_counts(spark, small_dir, scratch):
    out = trip_jobs.combine_trip_extracts(spark, small_dir, output=scratch)
    earlier = spark.read.parquet(f"{small_dir}/trips.parquet").count()
    later = spark.read.parquet(f"{small_dir}/trips_later.parquet").count()
    counts = dict(rows_of(out.groupBy("period").count()))
    assert counts == {"earlier": earlier, "later": later}
    assert out.columns[0] == "period" and "airport_fee" in out.columns
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert out.where((F.col("period") == "earlier") & F.col("airport_fee").isNotNull()).count() == 0
    version = latest_version(spark, scratch)
    assert os.path.isdir(f"{version}/period=earlier") and os.path.isdir(f"{version}/period=later")


def test_combining_fails_on_lossy_conversion(spark, scratch):
    # A made-up party size too large for a double to hold exactly.
    row = (1, None, None, 2**53 + 1, 1.0, 1, "N", 1, 1, 1, 1.0, 0.0, 0.5, 0.0, 0.0, 0.3, 1.8, 0.0)
    spark.createDataFrame([row], TRIPS_SCHEMA).write.parquet(f"{scratch}/src/trips.parquet")
    spark.createDataFrame([], trip_jobs.COMBINED_TRIPS_SCHEMA).write.parquet(f"{scratch}/src/trips_later.parquet")
    with pytest.raises(Exception, match="without loss"):
        trip_jobs.combine_trip_extracts(spark, f"{scratch}/src", output=f"{scratch}/out").collect()


def test_validation_splits_every_row(spark, odd_dir, scratch):
    quarantine = trip_jobs.validate_trips(spark, odd_dir, output=scratch)
    clean = trip_jobs.read_clean(spark, scratch)
    assert clean.columns == spark.read.parquet(f"{odd_dir}/trips.parquet").columns
    total = spark.read.parquet(f"{odd_dir}/trips.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    raw = spark.read.parquet(f"{odd_dir}/trips.parquet")
    assert same_rows(rows_of(clean.unionByName(quarantine.drop("reasons"))), rows_of(raw))


def test_validation_that_loses_rows_publishes_nothing(spark, small_dir, scratch, monkeypatch):
    # A made-up fault: the split forgets the trips of one vendor.
    split = trip_jobs.validate
    monkeypatch.setattr(trip_jobs, "validate", lambda trips: split(trips).where("VendorID <> 1"))
    with pytest.raises(RuntimeError, match="add up"):
        trip_jobs.validate_trips(spark, small_dir, output=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_row_ids_are_unique_over_many_files(spark, scratch):
    from wayfare.operators import ids

    spark.range(50).repartition(4).write.parquet(f"{scratch}/many")
    df = spark.read.parquet(f"{scratch}/many")
    listed = rows_of(ids.with_row_ids(df, "rid").select("rid", "id"))
    assert len({r[0] for r in listed}) == 50


def test_jobs_publish_empty_tables(spark, scratch):
    spark.createDataFrame([], TRIPS_SCHEMA).write.parquet(f"{scratch}/src/trips.parquet")
    spark.createDataFrame([], trip_jobs.COMBINED_TRIPS_SCHEMA).write.parquet(f"{scratch}/src/trips_later.parquet")
    spark.createDataFrame([(1, "A", "x", "Core")], ZONES_SCHEMA).write.parquet(f"{scratch}/src/zones.parquet")
    src = f"{scratch}/src"
    assert trip_jobs.prepare_trips(spark, src, output=f"{scratch}/p").count() == 0
    assert trip_jobs.enrich_trips_zones(spark, src, output=f"{scratch}/e").count() == 0
    assert trip_jobs.combine_trip_extracts(spark, src, output=f"{scratch}/c").count() == 0
    assert trip_jobs.validate_trips(spark, src, output=f"{scratch}/v").count() == 0


def test_csv_lookup_keeps_every_value(spark, scratch):
    # Made-up names with everything that a quoted field may hold.
    values = ["", None, " both ends ", "a,b", 'He said "x"', '"', "two\nlines", "return\rinside", "both\r\nof them", "back\\slash", '\\"']
    rows = [(i, value, 'say ""', "Core") for i, value in enumerate(values, 1)]
    frame = spark.createDataFrame(rows, ZONES_SCHEMA).repartition(2)
    write_csv(frame, f"{scratch}/many")
    assert sorted(rows_of(read_csv(spark, f"{scratch}/many", ZONES_SCHEMA, multi_line=True))) == rows
    write_csv(frame.coalesce(1), f"{scratch}/one")
    published = trip_jobs.load_zone_lookup(spark, scratch, output=f"{scratch}/pub", path=f"{scratch}/one/*.csv")
    assert sorted(rows_of(published)) == rows


def test_hand_written_csv_lookup(spark, scratch):
    # Made-up zones, quoted as other programs do.
    text = 'LocationID,Borough,Zone,service_zone\r\n1,"North\nEast","The ""Old"" Town, Quay", Core \r\n2,,"",Outer\r\n'
    with open(f"{scratch}/zones.csv", "w", newline="") as out:
        out.write(text)
    published = trip_jobs.load_zone_lookup(spark, scratch, output=f"{scratch}/pub", path=f"{scratch}/zones.csv")
    assert sorted(rows_of(published)) == [(1, "North\nEast", 'The "Old" Town, Quay', " Core "), (2, None, "", "Outer")]

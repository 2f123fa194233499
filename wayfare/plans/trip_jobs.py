"""Jobs that publish tables: prepared trips, the zone lookup, enriched,
combined and validated trips.

Each job publishes a new committed version of its output table
(:mod:`wayfare.storage`): a rerun after a stop replaces what readers see and
never duplicates rows, and nothing earlier is deleted. Jobs return the
published table read back from storage. Outputs default to folders below the
shared work folder (``spark.checkpoint.dir``); pass ``output`` to publish
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wayfare.functions.time import with_time_features
from wayfare.operators.enrich import lookup
from wayfare.operators.ids import with_row_ids
from wayfare.operators.quality import flag_rows
from wayfare.operators.reconcile import union_tagged
from wayfare.plans import inputs
from wayfare.plans.trip_reports import invalid_rules, outlier_rules
from wayfare.sources.tables import TRIPS_SCHEMA, ZONES_SCHEMA, read_csv, table_location
from wayfare.storage import publish_and_read, read_latest_version
from wayfare.workspace import table_path

# Schema of the combined extracts: the earlier layout with double party size
# and rate code, plus the later extract's fee columns (names lower-cased).
COMBINED_TRIPS_SCHEMA = StructType(
    [
        StructField(f.name, DoubleType()) if f.name in ("passenger_count", "RatecodeID") else f
        for f in TRIPS_SCHEMA.fields
    ]
    + [StructField("airport_fee", DoubleType()), StructField("cbd_congestion_fee", DoubleType())]
)


class LookupKeyError(ValueError):
    """The lookup key is null or repeated, so joins would drop or multiply facts."""


def prepare(trips: DataFrame) -> DataFrame:
    """Trips with a lasting ``trip_id`` first and the derived time columns last."""
    return with_time_features(with_row_ids(trips, "trip_id"))


def prepared_trips_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared trips of :func:`prepare_trips`, computed lazily, not written."""
    return prepare(inputs.trips(spark, source_dir))


def prepare_trips(
    spark: SparkSession, source_dir: str, output: str | None = None, month: str = "trips"
) -> DataFrame:
    """Read a month of raw trips, add ids and time features, publish it.

    Every run publishes a new version of ``<output>/<month>``; readers see
    the newest, so a rerun replaces the month instead of adding to it.
    """
    target = f"{output or table_path(spark, 'prepared_trips')}/{month}"
    return publish_and_read(prepare(inputs.trips(spark, source_dir)), target)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a headed CSV (declared types) or a Parquet table."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, schema=ZONES_SCHEMA, multi_line=True)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONES_SCHEMA.fields])


def check_unique_key(df: DataFrame, key: str) -> None:
    """Raise :class:`LookupKeyError` if ``key`` is null or repeated anywhere."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    ).first()
    if stats["null_keys"] or stats["repeated_keys"]:
        raise LookupKeyError(
            f"{key}: {stats['null_keys']} null and {stats['repeated_keys']} repeated key value(s)"
        )


def load_zone_lookup(
    spark: SparkSession, source_dir: str, output: str | None = None, path: str | None = None
) -> DataFrame:
    """Read the zone lookup, check its key, and publish it.

    Values are kept exactly as stored. Nothing is written when the key check
    fails.
    """
    zones = read_zone_lookup(spark, path or table_location(source_dir, "zones"))
    check_unique_key(zones, "LocationID")
    target = output or table_path(spark, "zones")
    return publish_and_read(zones, target)


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with pickup/dropoff borough and zone names (left joins)."""
    return lookup(
        trips,
        zones,
        "LocationID",
        {"pickup": "PULocationID", "dropoff": "DOLocationID"},
        {"Borough": "borough", "Zone": "zone"},
    ).select(*trips.columns, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def enrich_trips_zones(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write every trip with its pickup and dropoff borough and zone."""
    target = output or table_path(spark, "enriched_trips")
    enriched = enrich(inputs.trips(spark, source_dir), inputs.zones(spark, source_dir))
    return publish_and_read(enriched, target)


def combine_trip_extracts(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Conform both extracts to one schema and write them partitioned by period."""
    combined = union_tagged(
        {"earlier": inputs.trips(spark, source_dir), "later": inputs.trips_later(spark, source_dir)},
        COMBINED_TRIPS_SCHEMA,
    )
    target = output or table_path(spark, "combined_trips")
    written = publish_and_read(combined, target, ["period"])
    return written.select("period", *[f.name for f in COMBINED_TRIPS_SCHEMA.fields])


def validation_rules():
    """The seven plausibility rules, in reporting order."""
    return invalid_rules() + outlier_rules()


def validate(trips: DataFrame) -> DataFrame:
    """Trips with ``reasons`` (broken rule names) and a ``status`` column."""
    flagged = flag_rows(trips, validation_rules())
    status = F.when(F.size("reasons") > 0, "quarantine").otherwise("clean")
    return flagged.withColumn("status", status.cast(StringType()))


def validate_trips(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Split trips into a clean table and a quarantine with reasons.

    Publishes ``<output>/clean``, with the trips' own columns, and
    ``<output>/quarantine``; returns the quarantine. Fails before anything is
    written if the rows of both do not add up to the input's.
    """
    trips = inputs.trips(spark, source_dir)
    target = output or table_path(spark, "validated_trips")
    checked = validate(trips)
    clean = checked.where(F.col("status") == "clean").select(*trips.columns)
    quarantine = checked.where(F.col("status") == "quarantine").select(*trips.columns, "reasons")
    split, expected = clean.count() + quarantine.count(), trips.count()
    if split != expected:
        raise RuntimeError(f"{split} validated rows do not add up to {expected} input rows")
    publish_and_read(clean, f"{target}/clean")
    return publish_and_read(quarantine, f"{target}/quarantine")


def read_clean(spark: SparkSession, validated: str) -> DataFrame:
    """The newest clean trips published below ``validated``."""
    return read_latest_version(spark, f"{validated}/clean")


def read_quarantine(spark: SparkSession, validated: str) -> DataFrame:
    """The newest quarantined trips, with reasons, published below ``validated``."""
    return read_latest_version(spark, f"{validated}/quarantine")


def deduplicate_trips(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write every distinct trip once, with the number of its ``copies``."""
    trips = inputs.trips(spark, source_dir)
    distinct = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    return publish_and_read(distinct, output or table_path(spark, "distinct_trips"))


DEDUPLICATE_TRIPS_SQL = "SELECT *, COUNT(*) AS copies FROM trips GROUP BY ALL"

"""Typed access to the input tables.

Tables live as ``<source_dir>/<name>.parquet`` (a file or a folder of
files). Parquet carries its own schema; the declared schemas below are used
where a reader must not infer one: CSV lookups, text, and file streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Meter records of one month in the earlier extract layout.
TRIPS_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
    ]
)

# The later extract: double party size and rate code, two extra fee columns.
TRIPS_LATER_SCHEMA = StructType(
    [
        StructField(f.name, DoubleType()) if f.name in ("passenger_count", "RatecodeID") else f
        for f in TRIPS_SCHEMA.fields
    ]
    + [StructField("Airport_fee", DoubleType()), StructField("cbd_congestion_fee", DoubleType())]
)

ZONES_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

BOOKS_SCHEMA = StructType(
    [
        StructField("book_id", LongType()),
        StructField("work_id", LongType()),
        StructField("title", StringType()),
        StructField("lang", StringType()),
        StructField("released", DateType()),
    ]
)

BOOK_LINES_SCHEMA = StructType(
    [
        StructField("book_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
    ]
)

PERSON_AGES_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("age", IntegerType())]
)


def table_location(source_dir: str, name: str) -> str:
    """Path of table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with the schema stored in its footers."""
    return spark.read.parquet(table_location(source_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files or folders with their embedded schema."""
    return spark.read.parquet(*paths)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV. With ``schema`` no inference pass is made.

    Quoted fields may hold commas and doubled quotes; with ``multi_line`` also line
    breaks, for which Spark reads each file in one task. Blank fields are null.
    """
    reader = (
        spark.read.option("header", header)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')  # a doubled quote stands for one
        # Fields left blank become null; a quoted empty string stays one.
        .option("nullValue", "\x00")
        .option("emptyValue", "")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that :func:`read_csv` with ``multi_line`` gives back unchanged.

    Text with quotes, commas or line breaks is quoted, nulls are blank fields and
    empty strings quoted ones.
    """
    writer = df.write.option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files one record per line; blank lines are kept."""
    return spark.read.text(path).withColumnRenamed("value", column)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType) -> DataFrame:
    """Distribute in-memory tuples as a DataFrame with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Expose DataFrames as session views so SQL can name them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)

"""Loading the input tables of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.tables import read_table


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earlier monthly extract of meter records."""
    return read_table(spark, source_dir, "trips")


def trips_later(spark: SparkSession, source_dir: str) -> DataFrame:
    """The later monthly extract (drifted schema)."""
    return read_table(spark, source_dir, "trips_later")


def zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup (LocationID, Borough, Zone, service_zone)."""
    return read_table(spark, source_dir, "zones")


def books(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "books")


def book_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "book_lines")


def person_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "person_ages")


def stop_words_fr(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stop list for French text, one word per row."""
    return read_table(spark, source_dir, "stop_words_fr")

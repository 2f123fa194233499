"""Readers for the trip, zone, book and (name, age) tables."""

from wayfare.sources.tables import (
    BOOK_LINES_SCHEMA,
    BOOKS_SCHEMA,
    EVENTS_SCHEMA,
    PERSON_AGES_SCHEMA,
    TRIPS_LATER_SCHEMA,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
    from_rows,
    read_csv,
    read_lines,
    read_parquet,
    read_table,
    register_views,
    table_location,
    write_csv,
)

__all__ = [
    "BOOK_LINES_SCHEMA",
    "BOOKS_SCHEMA",
    "EVENTS_SCHEMA",
    "PERSON_AGES_SCHEMA",
    "TRIPS_LATER_SCHEMA",
    "TRIPS_SCHEMA",
    "ZONES_SCHEMA",
    "from_rows",
    "read_csv",
    "read_lines",
    "read_parquet",
    "read_table",
    "register_views",
    "table_location",
    "write_csv",
]

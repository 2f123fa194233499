"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from wayfare.workspace import work_dir

TABLES = ("trips", "trips_later", "zones", "books", "book_lines", "stop_words_fr", "person_ages", "events")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wayfare-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs read spark.checkpoint.dir; where it is unset, local mode gets a temporary folder.
    work_dir(session)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con

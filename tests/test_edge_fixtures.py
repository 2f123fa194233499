"""Hand-built trips, zones and lines that sit on every threshold and quirk.

The rows are made up for the test. Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from wayfare.plans import borough_reports as br
from wayfare.plans import trip_jobs, trip_sql as ts, word_counts as wc
from wayfare.sources.tables import BOOK_LINES_SCHEMA, TRIPS_SCHEMA, ZONES_SCHEMA


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# trip, pickup, dropoff, passengers, distance, PU, DO, fare, extra, tip, total
EDGE_TRIPS = [
    (1, "2019-01-06 05:59:59", "2019-01-06 06:09:59", 1, 2.0, 1, 2, 10.0, 0.5, 2.0, 12.5),
    (2, "2019-01-06 06:00:00", "2019-01-06 06:00:00", 0, 0.0, 1, 1, -5.0, 0.0, 0.0, -5.0),
    (3, "2019-01-07 12:00:00", "2019-01-07 15:00:00", 6, 100.0, 2, 1, 480.0, 0.0, 20.0, 500.0),
    (4, "2019-01-07 17:00:00", "2019-01-07 20:01:00", 7, 101.0, 2, 3, 490.0, 4.5, 30.0, 524.5),
    (5, "2019-01-07 22:00:00", "2019-01-07 21:59:00", None, 1.0, 3, 99, 6.0, 4.5, -1.0, 9.5),
    (6, "2019-01-12 11:59:59", "2019-01-12 12:29:59", 7, 4.0, 99, 2, 20.0, 1.0, 4.0, 25.0),
    (7, None, None, 2, 3.0, 1, 2, 12.0, 0.0, 3.0, 15.0),
]
EDGE_ZONES = [(1, "North", "A", "Core"), (2, "South", "B", "Core"), (3, None, "C", None)]
# Two spaces after "cat", a blank line and a tab inside a token.
EDGE_LINES = ["The cat  sat", "the Cat, the end.", "", "() -- , cat", "Don't can\tnow"]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    rows = []
    for t, pu, do, pc, dist, pul, dol, fare, extra, tip, total in EDGE_TRIPS:
        rows.append(
            (1, _ts(pu), _ts(do), pc, dist, 1, "N", pul, dol, 1, fare, extra, 0.5, tip, 0.0, 0.3, total, 2.5)
        )
    spark.createDataFrame(rows, TRIPS_SCHEMA).coalesce(1).write.parquet(f"{root}/trips.parquet")
    spark.createDataFrame(EDGE_ZONES, ZONES_SCHEMA).coalesce(1).write.parquet(f"{root}/zones.parquet")
    lines = [(1, i + 1, line) for i, line in enumerate(EDGE_LINES)]
    spark.createDataFrame(lines, BOOK_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/book_lines.parquet")
    return root


def test_durations_and_time_features(spark, edge_dir):
    prepared = trip_jobs.prepare_trips(spark, edge_dir, output=f"{edge_dir}/out")
    got = [r["trip_duration_minutes"] for r in prepared.orderBy("trip_id").collect()]
    assert got == [10.0, 0.0, 180.0, 181.0, -1.0, 30.0, None]
    last = prepared.orderBy("trip_id").collect()[-1]
    assert (last["time_period"], last["day_name"], last["day_of_week"], last["pickup_hour"]) == (
        "Late Night",
        "Saturday",
        None,
        None,
    )


def test_borough_groups_keep_unmatched_as_null(spark, edge_dir):
    assert rows_of(br.trips_pickups_by_borough(spark, edge_dir)) == [("North", 3), ("South", 2), (None, 2)]
    assert same_rows(
        rows_of(br.trips_distance_by_borough(spark, edge_dir)),
        [("South", 100.5, 2), ("North", 2.5, 2), (None, 2.5, 2)],
        ordered=True,
    )
    assert rows_of(br.trips_fare_by_borough(spark, edge_dir)) == [
        ("South", 512.25, 2), (None, 17.25, 2), ("North", 13.75, 2)
    ]


def test_sql_routes_need_both_boroughs(spark, edge_dir):
    assert rows_of(ts.sql_top_routes(spark, edge_dir)) == [
        ("North", "South", 2, 2.5, 13.75),
        ("North", "North", 1, 0.0, -5.0),
        ("South", "North", 1, 100.0, 500.0),
    ]


def test_validation_reasons_in_rule_order(spark, edge_dir):
    quarantine = trip_jobs.validate_trips(spark, edge_dir, output=f"{edge_dir}/validated")
    reasons = sorted(tuple(r["reasons"]) for r in quarantine.collect())
    assert reasons == sorted(
        [
            ("zero_passengers", "zero_distance", "negative_fare"),
            ("over_100_miles", "over_3_hours", "over_500_total", "over_6_passengers"),
            ("over_6_passengers",),
        ]
    )
    clean = trip_jobs.read_clean(spark, f"{edge_dir}/validated")
    assert clean.count() + quarantine.count() == len(EDGE_TRIPS)


@pytest.mark.parametrize(
    "stage,tokens,distinct",
    [("raw", 15, 12), ("lower", 15, 11), ("no_stopwords", 9, 8), ("clean", 7, 6)],
)
def test_token_stages(spark, edge_dir, stage, tokens, distinct):
    sizes = {r["stage"]: (r["tokens"], r["distinct_words"]) for r in wc.words_vocabulary_size(spark, edge_dir).collect()}
    assert sizes[stage] == (tokens, distinct)
    counts = wc.word_counts(spark.read.parquet(f"{edge_dir}/book_lines.parquet"), stage)
    assert counts.agg(F.sum("count")).first()[0] == tokens
    assert counts.count() == distinct


def test_clean_words_keep_punctuation_inside_tokens(spark, edge_dir):
    assert rows_of(wc.words_clean(spark, edge_dir)) == [
        ("cat", 2), ("--", 1), ("can\tnow", 1), ("cat,", 1), ("end.", 1), ("sat", 1)
    ]

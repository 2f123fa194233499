"""Event streams: late and repeated events, restarts, and what a session is at each moment."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import rows_of, same_rows
from wayfare.sources.tables import EVENTS_SCHEMA
from wayfare.streaming import event_streams as es


def at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


# Made-up events of two users, in four files that arrive one after another.
FILES = [
    [(1, at(0), 7, "click", None), (2, at(4), 7, "purchase", 5.0), (3, None, 7, "click", None)],
    [(4, at(9), 7, "click", None), (5, at(30), 8, "click", None), (6, at(1), None, "click", None)],
    [(7, at(6.5), 7, "view", None), (8, at(24), 7, "purchase", 9.0), (8, at(24), 7, "purchase", 9.0)],
    [(9, at(54), 8, "purchase", 1.0), (10, at(54.001), 8, "purchase", 2.0), (11, at(29), 8, "purchase", 3.0)],
]


@pytest.fixture()
def landing(spark, scratch):
    def arrive(number: int) -> None:
        spark.createDataFrame(FILES[number], EVENTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/part{number}")

    return arrive


def test_late_events_correct_closed_sessions(spark, scratch, landing):
    def sessions():
        es.track_activity(spark, f"{scratch}/landing/*", f"{scratch}/log", f"{scratch}/checkpoint", max_files_per_trigger=1)
        return sorted(rows_of(es.read_sessions(spark, f"{scratch}/log")))

    landing(0)
    assert sessions() == [(7, at(0), at(4), 2, False)]
    landing(1)
    assert sessions() == [(7, at(0), at(4), 2, True), (7, at(9), at(9), 1, True), (8, at(30), at(30), 1, False)]
    landing(2)
    assert sessions() == [(7, at(0), at(9), 4, True), (7, at(24), at(24), 2, True), (8, at(30), at(30), 1, False)]
    assert sum(row[3] for row in sessions()) == 7  # nothing new: a restart repeats nothing


def test_purchases_are_matched_across_restarts(spark, scratch, landing):
    for number in range(4):
        landing(number)
        es.match_purchases(spark, f"{scratch}/landing/*", scratch, f"{scratch}/checkpoint", max_files_per_trigger=1)
    second = (1, 7, at(0), 8, at(24), 9.0)
    want = [(1, 7, at(0), 2, at(4), 5.0), second, second, (4, 7, at(9), 8, at(24), 9.0), (4, 7, at(9), 8, at(24), 9.0)]
    want += [(5, 8, at(30), 9, at(54), 1.0), (3, 7, None, None, None, None), (6, None, at(1), None, None, None)]
    assert same_rows(rows_of(es.read_purchases(spark, scratch)), want)


def test_purchases_with_bounded_lateness(spark, scratch, landing):
    landing(0)
    es.match_purchases(spark, f"{scratch}/landing/*", scratch, f"{scratch}/checkpoint", lateness="2 days")
    want = [(1, 7, at(0), 2, at(4), 5.0), (3, 7, None, None, None, None)]
    assert same_rows(rows_of(es.read_purchases(spark, scratch)), want)


def test_no_events(spark, scratch):
    spark.createDataFrame([], EVENTS_SCHEMA).write.parquet(f"{scratch}/events.parquet")
    assert es.stream_user_sessions(spark, scratch).count() == 0
    assert es.stream_click_purchases(spark, scratch).count() == 0

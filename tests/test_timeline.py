"""Running totals and nearest marks against plain loops, on made-up moments."""

from __future__ import annotations

import datetime as dt
import random

from tests.helpers import rows_of
from wayfare.operators.timeline import nearest_marks, running_total
from wayfare.plans.trip_timelines import daily_peaks, under_way_timeline
from wayfare.sources.tables import TRIPS_SCHEMA

START = dt.datetime(2024, 3, 9, 22)


def moments(number: int) -> list[tuple]:
    draw = random.Random(number)
    keys = [1, 1, 1, 2, None]
    return [(draw.choice(keys), START + dt.timedelta(minutes=draw.randrange(0, 600, 20)), draw.random() < 0.2, draw.random() < 0.2) for _ in range(number)]


def test_nearest_marks_equal_a_plain_search(spark):
    rows = [*moments(150), (3, None, True, True), (3, START, False, None)]
    frame = spark.createDataFrame(rows, "k int, t timestamp_ntz, a boolean, b boolean")
    known = [row for row in rows if row[0] is not None and row[1] is not None]
    for later in (False, True):
        pick, sign = (min, 1) if later else (max, -1)

        def nearest(k, t, mark, itself):
            ahead = [r[1] for r in known if r[0] == k and r[mark] and ((r[1] - t) * sign > dt.timedelta(0) or (itself and r[1] == t))]
            return pick(ahead, default=None)

        want = {(k, t, nearest(k, t, 2, False), nearest(k, t, 3, True)) for k, t, *_ in known}
        found = rows_of(nearest_marks(frame, ["k"], "t", {"a": False, "b": True}, later=later))
        assert len(found) == len(want) and set(found) == want


def test_running_total_skips_moments_that_change_nothing(spark):
    hours = [(0, 2), (0, -1), (1, 1), (1, -1), (30, 4), (300, -5)]
    frame = spark.createDataFrame([(START + dt.timedelta(hours=h), c) for h, c in hours], "t timestamp_ntz, c int")
    want = [(START, 1), (START + dt.timedelta(hours=30), 5), (START + dt.timedelta(hours=300), 0)]
    assert sorted(rows_of(running_total(frame, "t", "c"))) == want
    assert rows_of(running_total(frame.limit(0), "t", "c")) == []


def test_peaks_of_days_that_trips_only_pass(spark):
    # Made-up trips: one over four days, two short ones at its start, one that ends before it began.
    day = dt.datetime(2024, 1, 1)
    spans = [(20, 96), (21, 22), (21, 24), (30, 29), (200, 200)]
    rest = (1, 1.0, 1, "N", 7, 8, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 0.0)
    rows = [(1, day + dt.timedelta(hours=a), day + dt.timedelta(hours=b), *rest) for a, b in spans]
    found = daily_peaks(under_way_timeline(spark.createDataFrame(rows, TRIPS_SCHEMA)))
    later = [(day.date() + dt.timedelta(days=n), 1, day + dt.timedelta(days=n)) for n in (1, 2, 3)]
    assert sorted(rows_of(found)) == [(day.date(), 3, day + dt.timedelta(hours=21)), *later]

"""Physical plans have the shape the reports are designed for."""

from __future__ import annotations

import re

import pytest

from wayfare.plans import borough_reports as br
from wayfare.plans import word_counts as wc


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(br.trips_distance_by_borough(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(trip_distance,0\.0\)", plan)


def test_lookup_is_broadcast_after_partial_aggregation(spark, small_dir):
    plan = plan_of(br.trips_pickups_by_borough(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_without_global_sort(spark, small_dir):
    plan = plan_of(br.trips_top_zone_routes(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_per_group_ranking_limits_before_shuffle(spark, small_dir):
    plan = plan_of(wc.top_words_per_book(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_chart_feeds_scan_trips_once(spark, small_dir):
    plan = plan_of(br.trip_chart_feeds(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*total_amount", plan)) == 1
    assert "Expand" in plan

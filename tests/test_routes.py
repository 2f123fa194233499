"""Quantiles, hourly zone counts and the demand forecast on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wayfare.functions.time import duration_seconds
from wayfare.operators.graph import shortest_paths
from wayfare.operators.quantiles import exact_quantiles
from wayfare.plans.trip_routes import zone_demand_forecast, zone_fastest_paths
from wayfare.plans.trip_sketches import add_route_summaries, distinct_routes_by_range
from wayfare.sources.tables import TRIPS_SCHEMA


def test_quantiles_are_values_that_occur(spark):
    rows = [("a", v) for v in (1, 2, 2, 10)] + [("b", 7), ("b", None), ("c", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", {"q25": 25, "q50": 50, "q90": 90})
    assert sorted(rows_of(found)) == [("a", 1, 2, 10, 4), ("b", 7, 7, 7, 1)]


def _write_trips(spark, folder, pickups):
    rest = (1, 1.0, 1, "N", 7, 8, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 0.0)
    rows = [(1, p, p + dt.timedelta(minutes=5), *rest) for p in pickups]
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(f"{folder}/trips.parquet")


def test_forecast_is_the_mean_of_the_last_four_weeks(spark, scratch):
    # Made-up pickups: Tuesdays at 9 in January 2019, twice on the 29th; the 1st is too old to count.
    tuesdays = [dt.datetime(2019, 1, day, 9, 30) for day in (1, 8, 15, 29, 29)]
    _write_trips(spark, scratch, tuesdays + [dt.datetime(2088, 1, 6, 9)])
    assert rows_of(zone_demand_forecast(spark, scratch)) == [(7, dt.datetime(2019, 2, 5, 9), 1.0)]


def test_forecast_without_trips_is_empty(spark, scratch):
    _write_trips(spark, scratch, [])
    assert rows_of(zone_demand_forecast(spark, scratch)) == []


def test_shortest_paths_equal_all_routes(spark):
    # Made-up links: a detour pays, 5 has no way back, and 9 only leads to itself.
    links = [(1, 2, 10), (2, 3, 10), (1, 3, 50), (3, 4, 1), (4, 1, 7), (4, 5, 100), (3, 5, 30), (2, 5, 41), (9, 9, 1)]
    best = {(a, b): c for a, b, c in links if a != b}
    for k in range(1, 6):
        for a in range(1, 6):
            for b in range(1, 6):
                if a != b and (a, k) in best and (k, b) in best:
                    best[a, b] = min(best.get((a, b), 1000), best[a, k] + best[k, b])
    found = rows_of(shortest_paths(spark.createDataFrame(links, "a int, b int, s long"), "a", "b", "s"))
    assert {(a, b): s for a, b, s, _ in found} == best and len(found) == len(best)
    direct = {(a, b): c for a, b, c in links}
    for a, b, s, path in found:
        assert (path[0], path[-1]) == (a, b) and sum(direct[step] for step in zip(path, path[1:])) == s
    assert rows_of(shortest_paths(spark.createDataFrame([], "a int, b int, s long"), "a", "b", "s")) == []


def test_ways_onward_are_not_sorted(spark, monkeypatch):
    # There are as many ways as triples of nodes; only the best of each pair may take memory.
    links = spark.createDataFrame([(a, b, 1 + a * b) for a in range(4) for b in range(4)], "a int, b int, s long")
    plans, checkpoint = [], type(links).checkpoint

    def noted(frame, *options):
        plans.append(frame._jdf.queryExecution().toString())
        return checkpoint(frame, *options)

    monkeypatch.setattr(type(links), "checkpoint", noted)
    assert shortest_paths(links, "a", "b", "s").count() == 12
    assert any("HashAggregate" in plan for plan in plans) and not any("SortAggregate" in plan for plan in plans)


def test_fastest_paths_use_medians(spark, small_dir):
    found = {(r["from_zone"], r["to_zone"]): r for r in zone_fastest_paths(spark, small_dir).collect()}
    assert all(r["direct_seconds"] is None or r["seconds"] <= r["direct_seconds"] for r in found.values())
    times = spark.read.parquet(f"{small_dir}/trips.parquet").select("PULocationID", "DOLocationID", duration_seconds().alias("s"))
    medians = exact_quantiles(times.where("s > 0"), ["PULocationID", "DOLocationID"], "s", {"m": 50}).collect()
    assert all(found[a, b]["direct_seconds"] == m for a, b, m, _ in medians if a != b)


def test_route_summaries_grow_day_by_day(spark, small_dir, scratch):
    trips = spark.read.parquet(f"{small_dir}/trips.parquet")
    days = trips.select("*", F.to_date("tpep_pickup_datetime").alias("day"))
    for part in (F.dayofmonth("day") < 20, F.dayofmonth("day") >= 20, F.dayofmonth("day") == 25):  # one day twice
        add_route_summaries(days.where(part).drop("day"), f"{scratch}/summaries")
    found = rows_of(distinct_routes_by_range(spark, f"{scratch}/summaries"))
    routes = {}
    for day, a, b in days.select("day", "PULocationID", "DOLocationID").distinct().collect():
        routes.setdefault(day, set()).add((a, b))
    assert len(found) == len(routes) * (len(routes) + 1) // 2
    for first, last, number in found:
        exact = len(set().union(*(some for day, some in routes.items() if first <= day <= last)))
        assert abs(number - exact) <= 0.05 * exact

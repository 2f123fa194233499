"""Models and sketches checked against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_views
from wayfare.operators.graph import pagerank
from wayfare.operators.regression import fit_two_regressors
from wayfare.plans import trip_models as tm
from wayfare.plans import trip_sketches as sk
from wayfare.plans import word_counts as wc


def dense_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[index[u], index[v]] += x
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {v: r[index[v]] for v in nodes}


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    # A made-up graph: node 4 has no out-edges, node 3 loops on itself.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 4, 1.0), (1, 2, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = dense_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_zone_route_rank_solves_the_rank_equation(spark, small_dir):
    edges = [tuple(r) for r in duck_views(small_dir).execute(
        "SELECT PULocationID, DOLocationID, COUNT(*)::DOUBLE FROM trips GROUP BY 1, 2").fetchall()]
    want = dense_pagerank(edges)
    got = {r["zone_id"]: r["rank"] for r in tm.zone_route_rank(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-9


def test_two_regressor_fit_matches_least_squares(spark, small_dir):
    con = duck_views(small_dir)
    data = np.array(con.execute(
        "SELECT tip_amount, trip_distance, passenger_count FROM trips "
        "WHERE tip_amount >= 0 AND trip_distance > 0 AND passenger_count IS NOT NULL").fetchall(), dtype=float)
    design = np.column_stack([np.ones(len(data)), data[:, 1], data[:, 2]])
    coef, *_ = np.linalg.lstsq(design, data[:, 0], rcond=None)
    resid = data[:, 0] - design @ coef
    r2 = 1 - resid @ resid / ((data[:, 0] - data[:, 0].mean()) ** 2).sum()
    row = tm.tip_linear_model(spark, small_dir).first()
    assert row["rows"] == len(data)
    assert [row["intercept"], row["distance_coef"], row["passenger_coef"]] == pytest.approx(list(coef), rel=1e-7)
    assert row["r2"] == pytest.approx(r2, rel=1e-7)


def test_fit_is_null_when_not_unique(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (2.0, 3.0, 6.0), (3.0, 5.0, 10.0)], "y double, a double, b double")
    row = fit_two_regressors(df, F.col("y"), F.col("a"), F.col("b")).first()
    assert row["coef_1"] is None and row["coef_2"] is None and row["intercept"] is None
    assert row["rows"] == 3


def test_fare_model_rows(spark, small_dir):
    n = duck_views(small_dir).execute(
        "SELECT COUNT(*) FROM (SELECT trip_distance, total_amount, "
        "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS d FROM trips) "
        "WHERE trip_distance > 0 AND trip_distance <= 100 AND d > 0 AND d <= 180 AND total_amount > 0").fetchall()[0][0]
    row = tm.fare_linear_model(spark, small_dir).first()
    assert row["rows"] == n and row["per_mile"] > 0 and 0 < row["r2"] <= 1


def exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values):
        if i + 1 >= q * n:
            return v


def test_distance_quantiles_within_tolerance(spark, small_dir):
    con = duck_views(small_dir)
    rows = con.execute(
        "SELECT z.Borough, t.trip_distance FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID "
        "WHERE t.trip_distance > 0").fetchall()
    groups = {}
    for b, d in rows:
        groups.setdefault(b, []).append(d)
    for r in sk.approx_distance_quantiles_by_borough(spark, small_dir).collect():
        values = groups[r["pickup_borough"]]
        assert r["trips"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = exact_quantile(values, q)
            assert abs(r[col] - exact) <= 0.1 * abs(exact)


def test_duration_medians_within_tolerance(spark, small_dir):
    rows = duck_views(small_dir).execute(
        "SELECT hour(tpep_pickup_datetime), d FROM (SELECT tpep_pickup_datetime, "
        "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS d FROM trips) WHERE d > 0").fetchall()
    groups = {}
    for h, d in rows:
        groups.setdefault(h, []).append(d)
    for r in sk.approx_duration_median_by_hour(spark, small_dir).collect():
        exact = exact_quantile(groups[r["pickup_hour"]], 0.5)
        assert r["trips"] == len(groups[r["pickup_hour"]])
        assert abs(r["median_minutes"] - exact) <= 0.05 * exact


def test_distinct_counts_within_tolerance(spark, small_dir):
    con = duck_views(small_dir)
    exact = dict(con.execute(
        "SELECT CAST(tpep_pickup_datetime AS DATE), COUNT(DISTINCT (PULocationID, DOLocationID)) FROM trips "
        "WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1").fetchall())
    for r in sk.approx_distinct_routes_by_day(spark, small_dir).collect():
        assert abs(r["routes"] - exact[r["pickup_date"]]) <= 0.05 * exact[r["pickup_date"]]
    words = wc.words_clean(spark, small_dir).count()
    estimate = wc.approx_distinct_words(spark, small_dir).first()[0]
    assert abs(estimate - words) <= 0.05 * words


def test_duration_predictor_beats_the_mean(spark, small_dir):
    row = tm.trip_duration_predictor(spark, small_dir).first()
    assert row["test_rows"] > 0 and row["train_rows"] > row["test_rows"]
    assert row["rmse"] < row["baseline_rmse"]


def test_tip_classifier_is_no_worse_than_the_majority_guess(spark, small_dir):
    row = tm.tip_given_classifier(spark, small_dir).first()
    assert row["test_rows"] > 0 and 0.0 <= row["auc"] <= 1.0
    assert row["accuracy"] >= row["majority_accuracy"] - 0.01
    assert 0.0 <= row["tipped_share"] <= 1.0


def test_segments_cover_all_trips(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/trips.parquet").count()
    rows = tm.trip_segments_clustering(spark, small_dir).collect()
    assert sum(r["trips"] for r in rows) == n
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    distances = [r["avg_distance"] for r in rows]
    assert distances == sorted(distances)


def test_pagerank_with_longer_steps_is_also_exact(spark):
    # Made-up edges; no node leads to node 5, and node 4 leads nowhere.
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 4, 1.0), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df, check_every=10).collect()}
    want = dense_pagerank(edges)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)

"""Edge cases of the building blocks on small made-up frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from wayfare.functions.numeric import guarded_corr
from wayfare.functions.text import is_punctuation, split_tokens
from wayfare.functions.time import day_name, duration_minutes, time_period
from wayfare.operators.enrich import lookup
from wayfare.operators.measures import count_where, grouped, grouped_via_lookup, mean_of, row_count
from wayfare.operators.quality import count_rules, flag_rows
from wayfare.operators.ranking import extreme_groups, top_k_per_group
from wayfare.operators.reconcile import conform


def test_means_keep_tiny_values_and_allow_nan(spark):
    facts = spark.createDataFrame([(1, 1e-7), (1, 3e-7), (2, float("nan")), (3, None)], "k int, v double")
    got = {r["k"]: r["m"] for r in grouped(facts, ["k"], [mean_of("m", F.col("v"))]).collect()}
    assert abs(got[1] - 2e-7) < 1e-15 and got[2] != got[2] and got[3] is None


def test_two_level_measures_equal_one_level(spark):
    facts = spark.createDataFrame(
        [(1, 2.5, 10), (1, 3.5, 20), (2, -1.0, 30), (3, None, 40), (9, 4.0, 50)], "zone int, v double, w int"
    )
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "id int, name string")
    measures = [row_count("n"), mean_of("avg_v", F.col("v")), count_where("big", F.col("w") > 25)]
    two = grouped_via_lookup(facts, "zone", dim, "id", {"name": "name"}, [], measures, role="r")
    joined = lookup(facts, dim, "id", {"r": "zone"}, {"name": "name"})
    one = grouped(joined, ["r_name"], measures)
    assert sorted(rows_of(two), key=str) == sorted(rows_of(one), key=str)
    assert dict((r[0], r[1]) for r in rows_of(two)) == {"A": 3, None: 2}


def test_lookup_keeps_unmatched_rows_and_only_listed_columns(spark):
    facts = spark.createDataFrame([(1, 2), (5, 1)], "a int, b int")
    dim = spark.createDataFrame([(1, "x", "extra"), (2, "y", "extra")], "id int, name string, other string")
    out = lookup(facts, dim, "id", {"p": "a", "q": "b"}, {"name": "name"})
    assert out.columns == ["a", "b", "p_name", "q_name"]
    assert sorted(rows_of(out), key=str) == sorted([(1, 2, "x", "y"), (5, 1, None, "x")], key=str)


def test_extreme_groups_break_ties_by_earliest_key_and_null_last(spark):
    counts = spark.createDataFrame(
        [(dt.date(2024, 1, 3), 5), (dt.date(2024, 1, 1), 5), (None, 1), (dt.date(2024, 1, 2), 1)],
        "d date, count long",
    )
    rows = {r["kind"]: (r["d"], r["count"]) for r in extreme_groups(counts, "d").collect()}
    assert rows == {"slowest": (dt.date(2024, 1, 2), 1), "busiest": (dt.date(2024, 1, 1), 5)}


def test_top_k_per_group_ties_by_order(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 2), ("g", "c", 1), ("h", "z", 1)], "g string, k string, n int")
    out = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("k")], 2).select("g", "k", "rank")
    assert sorted(rows_of(out)) == [("g", "a", 1), ("g", "b", 2), ("h", "z", 1)]


def test_rule_counts_are_zero_on_empty_input(spark):
    df = spark.createDataFrame([], "x double")
    assert rows_of(count_rules(df, [("neg", F.col("x") < 0)])) == [(0,)]


def test_flags_list_rules_in_order_and_ignore_nulls(spark):
    df = spark.createDataFrame([(0.0, -1.0), (None, None), (5.0, 1.0)], "a double, b double")
    rules = [("a_zero", F.col("a") == 0), ("b_negative", F.col("b") < 0)]
    assert [r["reasons"] for r in flag_rows(df, rules).collect()] == [["a_zero", "b_negative"], [], []]


def test_guarded_correlation(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(guarded_corr("x", "y")).first()[0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.0)], "x double, y double")
    assert line.agg(guarded_corr("x", "y")).first()[0] == pytest.approx(1.0)


def test_time_labels_and_durations(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10)), (None, None)],
        "s timestamp_ntz, e timestamp_ntz",
    )
    out = df.select(
        duration_minutes("s", "e").alias("m"), time_period(F.hour("s")).alias("p"), day_name(F.dayofweek("s")).alias("d")
    )
    assert rows_of(out) == [(80.0, "Late Night", "Sunday"), (None, "Late Night", "Saturday")]


def test_tokens_and_punctuation(spark):
    df = spark.createDataFrame([(" a  b ",)], "line string")
    assert df.select(split_tokens("line")).first()[0] == ["", "a", "", "b", ""]
    toks = spark.createDataFrame([(t,) for t in [",", "()", "--", "...", "end.", "?!"]], "w string")
    kept = [r["w"] for r in toks.where(~is_punctuation(F.col("w"))).collect()]
    assert kept == ["--", "...", "end.", "?!"]


def test_conform_matches_names_ignoring_case(spark):
    df = spark.createDataFrame([(1.0, 2)], "Airport_fee double, n long")
    out = conform(df, spark.createDataFrame([], "airport_fee double, n double, missing string").schema)
    assert out.columns == ["airport_fee", "n", "missing"]
    assert rows_of(out) == [(1.0, 2.0, None)]

"""Versioned tables and batch attempts: reruns and replays never duplicate."""

from __future__ import annotations

import os

import pytest

from wayfare.storage import latest_version, publish, read_batches, read_latest_version, write_batch_attempt


def test_replayed_batch_is_read_once(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch_attempt(first, scratch, 0)
    write_batch_attempt(first, scratch, 0)  # a replay of batch 0 after a failure
    write_batch_attempt(spark.createDataFrame([(3, "c")], "k int, v string"), scratch, 1)
    rows = sorted((r["batch_id"], r["k"]) for r in read_batches(spark, scratch).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]


def test_uncommitted_attempt_is_ignored(spark, scratch):
    write_batch_attempt(spark.createDataFrame([(1,)], "k int"), scratch, 0)
    # A made-up half-written attempt: a folder without the commit marker.
    broken = f"{scratch}/batch_id=0/attempt=00000000T000000000000-dead"
    os.makedirs(broken)
    assert [r["k"] for r in read_batches(spark, scratch).collect()] == [1]


def test_newest_committed_version_wins(spark, scratch):
    publish(spark.createDataFrame([(1,)], "k int"), scratch)
    newer = publish(spark.createDataFrame([(2,)], "k int"), scratch)
    assert latest_version(spark, scratch) == newer
    assert [r["k"] for r in read_latest_version(spark, scratch).collect()] == [2]


def test_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        latest_version(spark, f"{scratch}/nothing")

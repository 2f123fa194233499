"""Laws that hold between reports, and independence from file layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from wayfare.plans import borough_reports as br
from wayfare.plans import word_counts as wc

TABLES = ("trips", "trips_later", "zones", "books", "book_lines", "person_ages")


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory):
    """The small tables rewritten as many files in shuffled row order."""
    root = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        df.repartition(7, F.xxhash64(*df.columns)).write.parquet(f"{root}/{t}.parquet")
    return root


def test_borough_counts_sum_to_trips(spark, small_dir):
    total = spark.read.parquet(f"{small_dir}/trips.parquet").count()
    for report in (br.trips_pickups_by_borough, br.trips_dropoffs_by_borough):
        assert report(spark, small_dir).agg(F.sum("count")).first()[0] == total


def test_raw_counts_sum_to_tokens_and_stages_shrink(spark, odd_dir):
    sizes = {r["stage"]: (r["tokens"], r["distinct_words"]) for r in wc.words_vocabulary_size(spark, odd_dir).collect()}
    assert wc.words_raw(spark, odd_dir).agg(F.sum("count")).first()[0] == sizes["raw"][0]
    tokens = [sizes[s][0] for s in wc.STAGES]
    assert tokens == sorted(tokens, reverse=True)
    assert sizes["lower"][1] <= sizes["raw"][1]


def test_per_book_counts_sum_to_clean_counts(spark, odd_dir):
    per_book = wc.words_per_book(spark, odd_dir).groupBy("word").agg(F.sum("count").alias("count"))
    assert same_rows(rows_of(per_book), rows_of(wc.words_clean(spark, odd_dir)))


def test_lower_case_law(spark, scratch):
    # Made-up lines; changing the case of ASCII letters must not change lower-cased counts.
    from wayfare.sources.tables import BOOK_LINES_SCHEMA

    lines = ["The Cat sat", "  tHE  cat ", "Élan vital", ""]
    a = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], BOOK_LINES_SCHEMA)
    b = spark.createDataFrame([(1, i, line.swapcase()) for i, line in enumerate(lines)], BOOK_LINES_SCHEMA)
    assert same_rows(rows_of(wc.word_counts(a, "lower")), rows_of(wc.word_counts(b, "lower")))

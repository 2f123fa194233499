"""Randomised checks against plain-Python computations of the same thing."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wayfare.functions.text import PUNCTUATION, STOP_WORDS
from wayfare.plans.word_counts import word_counts

ALPHABET = "abcAB Éé\tİ,.-'’()!?;" + "  "
lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)
amounts = st.lists(
    st.one_of(st.none(), st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 100)),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_counts(lines, stage):
    tokens = []
    for line in lines:
        text = line if stage == "raw" else line.lower()
        tokens.extend(text.split(" "))
    if stage in ("no_stopwords", "clean"):
        tokens = [t for t in tokens if t != "" and t not in STOP_WORDS]
    if stage == "clean":
        tokens = [t for t in tokens if t not in PUNCTUATION]
    return Counter(tokens)


@SETTINGS
@given(lines=lines_strategy, stage=st.sampled_from(["raw", "lower", "no_stopwords", "clean"]))
def test_word_counts_match_python(spark, lines, stage):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r["word"]: r["count"] for r in word_counts(df, stage).collect()}
    assert got == dict(python_counts(lines, stage))

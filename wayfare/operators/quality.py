"""Plausibility rules over rows: count, flag, and split.

A rule is a name and a predicate. A null in a predicate breaks no rule.
Rules may overlap; counting never removes rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def count_rules(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()) -> DataFrame:
    """Rows breaking each rule (0 when none), overall or per ``keys``; one pass."""
    aggs = [F.count_if(pred).alias(name) for name, pred in rules]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))


def flag_rows(df: DataFrame, rules: Sequence[Rule], reasons_col: str = "reasons") -> DataFrame:
    """Append the broken-rule names; an empty array means the row is clean."""
    return df.withColumn(reasons_col, broken_rules(rules))

"""Grouped measures that can be computed in two levels.

A measure is split into partial aggregates, a merge, and a final
expression. That lets a report aggregate the big fact table once by a
fine key (such as a zone id), look up coarse attributes (such as the
borough) on the small partial result, and finish the aggregation there.
The big table is never joined row by row, and hot keys are absorbed by the
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.enrich import lookup


@dataclass(frozen=True)
class Measure:
    """One output column: partial aggregates, how to merge them, how to finish."""

    name: str
    parts: tuple[tuple[str, Column], ...]  # (part name, aggregate over rows)
    merges: tuple[tuple[str, str], ...]  # (part name, merge function name: sum/min/max)
    final: Column  # expression over part names

    def partial_aggs(self) -> list[Column]:
        return [agg.alias(f"{self.name}__{p}") for p, agg in self.parts]

    def merge_aggs(self) -> list[Column]:
        out = []
        for p, how in self.merges:
            c = F.col(f"{self.name}__{p}")
            merged = {"sum": F.sum, "min": F.min, "max": F.max}[how](c)
            out.append(merged.alias(f"{self.name}__{p}"))
        return out

    def finish(self) -> Column:
        return self.final.alias(self.name)


def _part(name: str, p: str) -> Column:
    return F.col(f"{name}__{p}")


def row_count(name: str = "count") -> Measure:
    """Number of rows."""
    return Measure(name, (("n", F.count(F.lit(1))),), (("n", "sum"),), _part(name, "n").cast("long"))


def count_where(name: str, predicate: Column) -> Measure:
    """Number of rows where ``predicate`` is true (null counts as false)."""
    return Measure(name, (("n", F.count_if(predicate)),), (("n", "sum"),), F.coalesce(_part(name, "n"), F.lit(0)).cast("long"))


def mean_of(name: str, value: Column) -> Measure:
    """Mean of non-null values."""
    return Measure(
        name,
        (("s", F.sum(value.cast("double"))), ("c", F.count(value))),
        (("s", "sum"), ("c", "sum")),
        F.when(_part(name, "c") > 0, _part(name, "s") / _part(name, "c")),
    )


def minimum_of(name: str, value: Column) -> Measure:
    return Measure(name, (("m", F.min(value)),), (("m", "min"),), _part(name, "m"))


def maximum_of(name: str, value: Column) -> Measure:
    return Measure(name, (("m", F.max(value)),), (("m", "max"),), _part(name, "m"))


def grouped(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """One row per distinct key (or one row overall) with every measure; one shuffle."""
    partial = [a for m in measures for a in m.partial_aggs()]
    agg = df.groupBy(*keys).agg(*partial) if keys else df.agg(*partial)
    return agg.select(*keys, *[m.finish() for m in measures])


def grouped_via_lookup(
    facts: DataFrame,
    fact_key: str,
    dim: DataFrame,
    dim_key: str,
    attributes: Mapping[str, str],
    keys: Sequence[str],
    measures: Sequence[Measure],
    role: str = "pickup",
) -> DataFrame:
    """Group facts by looked-up attributes plus ``keys``.

    Aggregates ``facts`` by ``fact_key`` and ``keys`` first, joins the small
    partial result to ``dim`` (left, so unmatched ids form a null group),
    then merges partial aggregates per ``role_attribute`` and ``keys``.
    """
    partial_cols = [a for m in measures for a in m.partial_aggs()]
    partial = facts.groupBy(fact_key, *keys).agg(*partial_cols)
    enriched = lookup(partial, dim, dim_key, {role: fact_key}, attributes)
    group_cols = [f"{role}_{suffix}" for suffix in attributes.values()] + list(keys)
    merged = enriched.groupBy(*group_cols).agg(*[a for m in measures for a in m.merge_aggs()])
    return merged.select(*group_cols, *[m.finish() for m in measures])

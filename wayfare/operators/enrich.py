"""Attach attributes of a dimension table to facts, once per role.

A trip refers to the zone lookup twice (pickup and dropoff). Each role is a
left equi-join on the role's key, so unmatched facts stay with null
attributes. Spark broadcasts the lookup if its size allows, and otherwise
shuffles both sides, splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left-join ``dim`` to ``facts`` once per role.

    ``roles`` maps a role prefix to the fact column holding the key, e.g.
    ``{"pickup": "PULocationID"}``; ``columns`` maps dimension columns to
    output suffixes, e.g. ``{"Borough": "borough"}``, giving
    ``pickup_borough``. Only the listed columns are carried. The dimension
    key must be unique, or facts would be multiplied.
    """
    out = facts
    for role, fact_key in roles.items():
        side = dim.select(
            F.col(key).alias(f"__{role}_key"),
            *[F.col(src).alias(f"{role}_{suffix}") for src, suffix in columns.items()],
        )
        out = out.join(side, out[fact_key] == side[f"__{role}_key"], "left").drop(f"__{role}_key")
    return out

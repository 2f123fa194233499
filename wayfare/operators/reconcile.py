"""Bring extracts with drifting schemas to one declared schema.

Columns are matched by name ignoring case. Each value is cast to the
declared type and cast back; if the round trip changes a non-null value,
the job fails instead of silently losing precision. Columns an extract
lacks are null in its rows; columns that the schema lacks are an error, so no
data is left out unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lossless_cast(c: Column, source_type, target_type, name: str) -> Column:
    """Cast ``c`` to ``target_type``, raising if any value would change."""
    if source_type == target_type:
        return c
    cast = c.cast(target_type)
    back = cast.cast(source_type)
    return F.when(c.isNull() | (back == c), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{name}: value cannot be converted without loss: "), c.cast("string")))
    )


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Select ``df`` in the ``target`` schema (case-insensitive names)."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    unknown = sorted(by_lower.keys() - {f.name.lower() for f in target.fields})
    if unknown:
        raise ValueError(f"columns that the target schema lacks: {', '.join(unknown)}")
    out = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(lossless_cast(F.col(f"`{src.name}`"), src.dataType, field.dataType, field.name).alias(field.name))
    return df.select(*out)


def union_tagged(frames: dict[str, DataFrame], target: StructType, tag: str = "period") -> DataFrame:
    """Conform each frame, tag its rows with its key, and union them by name."""
    parts = [conform(df, target).select(F.lit(key).alias(tag), "*") for key, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

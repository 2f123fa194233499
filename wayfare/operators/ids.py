"""Lasting row ids derived from where a row is stored.

``monotonically_increasing_id`` changes with the split of files into tasks
and is recomputed by every action. The ids here depend only on the input
file and the row's position in it, so rerunning a job over the same files
gives the same ids, whatever the partitioning or executor losses.

    id = file_ordinal * 2**FILE_SHIFT + row_index_in_file

``file_ordinal`` numbers the input files in path order. The ordinals come
from the file listing Spark's driver already holds to plan the scan
(``DataFrame.inputFiles``), so no extra pass over the rows is needed; the
small (path, ordinal) table is broadcast to the scan tasks. Both ways of
building it give the same ordinals.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_SHIFT = 36  # up to 2**36 rows per file, 2**27 files
_FILE = "__source_file"
_ROW = "__source_row"
# "scheme:///path" and "scheme:/path" name the same file; compare one form.
_SCHEME_SLASHES = r"^([A-Za-z][A-Za-z0-9+.-]*):/+"


def with_source_position(df: DataFrame) -> DataFrame:
    """Append file path and row index; ``df`` must be a direct file scan."""
    return df.select(
        "*",
        F.regexp_replace(F.col("_metadata.file_path"), _SCHEME_SLASHES, "$1:/").alias(_FILE),
        F.col("_metadata.row_index").alias(_ROW),
    )


def compose_id(ordinal: Column, row_index: Column, shift: int) -> Column:
    """``ordinal * 2**shift + row_index``, failing loudly on overflow."""
    limit = 1 << shift
    return F.when(
        row_index < F.lit(limit), ordinal.cast("long") * F.lit(limit) + row_index.cast("long")
    ).otherwise(F.raise_error(F.lit(f"row index beyond 2^{shift} in one file")))


def _file_ordinals(df: DataFrame) -> DataFrame:
    """(file, ordinal) for every input file of ``df``, in path order."""
    listed = sorted({re.sub(_SCHEME_SLASHES, r"\1:/", f) for f in df.inputFiles()})
    spark = df.sparkSession
    # One array literal, exploded in the JVM. The list of files, which the driver holds
    # anyway, is always the side that is sent, so rows are never shuffled for their ids.
    files = spark.range(1).select(F.posexplode(F.lit(listed).cast("array<string>")).alias("__file_ordinal", _FILE))
    return F.broadcast(files)


def with_row_ids(df: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Prepend a lasting unique id to every row of a Parquet scan."""
    positioned = with_source_position(df)
    joined = positioned.join(_file_ordinals(df), _FILE, "left")
    return joined.select(
        compose_id(F.col("__file_ordinal"), F.col(_ROW), FILE_SHIFT).alias(id_col),
        *[F.col(c) for c in df.columns],
    )


def positioned_rows(df: DataFrame) -> DataFrame:
    """``df`` with its storage position, for choosing rows before ids exist.

    Ordering by the two position columns is the same as ordering by the id
    :func:`with_row_ids` gives, so a report can pick a few rows first and
    attach ids to those rows only (:func:`attach_ids`).
    """
    return with_source_position(df)


def position_order() -> list[Column]:
    """Sort keys equal to ascending row id."""
    return [F.col(_FILE).asc(), F.col(_ROW).asc()]


def attach_ids(source: DataFrame, picked: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Replace the position columns of a few ``picked`` rows by their ids.

    ``source`` is the file scan the rows were picked from.
    """
    ordinals = _file_ordinals(source)
    joined = picked.join(ordinals, _FILE, "left")
    rest = [c for c in picked.columns if c not in (_FILE, _ROW)]
    return joined.select(compose_id(F.col("__file_ordinal"), F.col(_ROW), FILE_SHIFT).alias(id_col), *rest)


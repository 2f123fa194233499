"""A bitmap of fixed size that tells which rows can't have one of many keys.

Joining texts with a set of keys moves every text. The bitmap is small enough to
send to all tasks whatever the number of keys, and lets them keep most rows
without a key out of the join. More keys let more rows through, never fewer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import mix

BITS = 26
_GROUP_BITS = 20


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)


def build_filter(keys: DataFrame) -> np.ndarray:
    """Bitmap of the first column of ``keys`` (long); nulls are left out."""
    keys = keys.toDF("key").where("key is not null")

    @F.arrow_udf("long")
    def slot(keys: pa.Array) -> pa.Array:
        return pa.array(_slots(keys.to_numpy()))

    def pack(rows: pa.Table) -> pa.Table:
        slots = rows.column("slot").to_numpy()
        marks = np.zeros(1 << _GROUP_BITS, bool)
        marks[slots & (len(marks) - 1)] = True
        return pa.table({"part": slots[:1] >> _GROUP_BITS, "bits": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    slots = keys.select(slot("key").alias("slot")).distinct()
    packed = slots.groupBy(F.shiftright("slot", _GROUP_BITS)).applyInArrow(pack, "part long, bits binary")
    out = np.zeros((1 << (BITS - _GROUP_BITS), 1 << (_GROUP_BITS - 3)), np.uint8)
    for part, bits in packed.collect():  # 2 ** (BITS - _GROUP_BITS) rows at most
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def may_have(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in ``bitmap``."""
    slots = _slots(keys)
    return (bitmap[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1


def without_ids(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose doc_id (long) is not in ``removed``; null ids stay.

    Only rows that the bitmap can't clear are moved to be joined.
    """
    removed = removed.select(F.col("doc_id").alias("removed_id"))
    bitmap = documents.sparkSession.sparkContext.broadcast(build_filter(removed))

    @F.arrow_udf("boolean")
    def doubtful(ids: pa.Array) -> pa.Array:
        return pa.array(may_have(bitmap.value, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(False))

    doubt = doubtful(documents["doc_id"].cast("long"))
    checked = documents.where(doubt).join(removed, F.col("doc_id") == F.col("removed_id"), "left_anti")
    return documents.where(~doubt).unionByName(checked)

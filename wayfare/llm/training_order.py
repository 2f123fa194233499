"""Writes token sequences in a random but reproducible training order.

Texts are tokenised, joined end to end and cut into sequences of one length. A
keyed Feistel network permutes the numbers 0 to n - 1: it gives each sequence its
slot in the training order without any table, and cycle-walking keeps the slots
below n. Ranges of slots become shards in which every sequence takes the same
number of bytes, so a reader finds any slot by arithmetic and can resume anywhere.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import chunks, mix
from wayfare.workspace import work_dir

#: How texts are cut before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROUNDS = 6
#: Shards that a reader fetches at once.
READ_SHARDS = 64


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of ``numbers`` under the permutation of 0 to ``size`` - 1 that ``key`` selects."""
    half = max(1, -(-(max(size - 1, 1)).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.uint64(key & 0xFFFFFFFFFFFFFFFF) + np.arange(1, _ROUNDS + 1, dtype=np.uint64))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def load_ranks(ranks_file: str) -> dict[bytes, int]:
    """Byte-pair ranks from a file of base64 tokens and numbers."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokens_of(texts: pa.Array, encoding: tiktoken.Encoding, end: int) -> np.ndarray:
    """Tokens of all texts, with ``end`` after each."""
    mark, out = np.array([end], np.uint32), [np.zeros(0, np.uint32)]
    for text in texts.to_pylist():
        out += encoding.encode_to_numpy(text, disallowed_special=()), mark
    return np.concatenate(out)


def write_training_order(
    documents: DataFrame,
    ranks_file: str,
    key: int = 0,
    length: int = 1024,
    shard_sequences: int = 256,
    folder: str | None = None,
) -> DataFrame:
    """Write shards of all texts' tokens in the order that ``key`` selects.

    The shards go to Parquet files in ``folder``, which must not exist yet (without
    it, to a new one below the work folder). Each file holds a range of shards in
    order. Returns the written shards; ``read_sequences`` goes through them.

    ``ranks_file`` holds byte-pair ranks; the number after the last marks the end of
    each text. There is a row for each shard: shard, first_slot, n_sequences and
    ``tokens``, in which slot s starts at byte 2 * length * (s - first_slot) and each
    token is a little-endian 16-bit number (32-bit, and twice the bytes, for larger
    vocabularies). Each task's last sequence is filled up with end marks. Null texts
    are left out; empty ones are an end mark. Without any text there are no shards.
    """
    spark = documents.sparkSession
    ranks = load_ranks(ranks_file)
    end = len(ranks)
    shared = spark.sparkContext.broadcast(ranks)
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        task, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, kind)

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            parts = [x.tobytes() for x in tokens.reshape(-1, length)]
            place = np.arange(number, number + len(parts))
            return pa.record_batch({"task": np.full(len(parts), task), "number": place, "tokens": pa.array(parts, pa.binary())})

        for batch in chunks(batches):
            rest = np.append(rest, tokens_of(batch.column("text"), encoding, end).astype(kind))
            whole = len(rest) // length * length
            yield rows(rest[:whole])
            number, rest = number + whole // length, rest[whole:]
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end, kind)))

    # Sequences are stored once, so that numbering them doesn't tokenise the texts again.
    run = uuid.uuid4().hex
    path = f"{work_dir(spark)}/wayfare/sequences-{run}"
    cut_up = documents.select("text").where("text is not null").mapInArrow(cut, "task long, number long, tokens binary")
    cut_up.write.parquet(path, compression="zstd")
    sequences = spark.read.schema(cut_up.schema).parquet(path)
    counts = sequences.groupBy("task").count().orderBy("task").collect()  # a row for each task
    total, before = 0, []
    for task, count in counts:
        before.append((task, total))
        total += count
    starts = F.broadcast(spark.createDataFrame(before, "task long, before long"))

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), total, key))

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        tokens = b"".join(rows.column("tokens").to_pylist())
        first = rows.column("slot")[0].as_py()
        return pa.table(
            {
                "shard": [first // shard_sequences],
                "first_slot": [first],
                "n_sequences": [rows.num_rows],
                "tokens": pa.array([tokens], pa.binary()),
            }
        )

    placed = sequences.join(starts, "task").select(slot(F.col("before") + F.col("number")).alias("slot"), "tokens")
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences)).repartitionByRange("shard")
    shards = placed.groupBy("shard").applyInArrow(join, "shard long, first_slot long, n_sequences long, tokens binary")
    folder = folder or f"{work_dir(spark)}/wayfare/shards-{run}"
    shards.write.parquet(folder, compression="zstd")
    return spark.read.schema(shards.schema).parquet(folder)


def read_sequences(shards: DataFrame, slot: int = 0) -> Iterator[tuple[int, bytes]]:
    """Each slot from ``slot`` on, in training order, with the bytes of its sequence.

    ``shards`` are written ones. Those before ``slot`` are not fetched, so training
    that stopped goes on at the slot after its last.
    """
    head = shards.where("shard = 0").select("n_sequences").first()
    number = slot // head["n_sequences"] if head else 0
    while rows := shards.where(F.col("shard").between(number, number + READ_SHARDS - 1)).orderBy("shard").collect():
        for row in rows:
            first, size = row["first_slot"], len(row["tokens"]) // row["n_sequences"]
            for k in range(max(slot - first, 0), row["n_sequences"]):
                yield first + k, bytes(row["tokens"][k * size : (k + 1) * size])
        number += READ_SHARDS

"""Samples SentencePiece segmentations of texts, and decodes them without loss.

All ways to cut a stretch of text into vocabulary pieces form a lattice. Forward
filtering gives each place the total weight of the ways that lead to it; backward
sampling then draws one way in proportion to its weight. Draws depend on the
row's key and the seed alone, so every run gives the same pieces.

Pieces never reach across a space, so each distinct stretch between spaces has its
lattice built once for many texts. Bytes that no piece covers stand for themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from wayfare.llm.words import byte_sums, chunks, mix, text_bytes

#: Log weight of a byte that stands for itself: pieces come first wherever there are any.
_BYTE_WEIGHT = -30.0
_SPACE_SIGN = "▁"
_UPPER = np.uint64(44)
#: A lattice takes many times the memory of its text.
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """A vocabulary, with a table of all beginnings of pieces by length."""

    keys: tuple[np.ndarray, ...]  # sorted keys of beginnings, for each length in bytes
    ids: tuple[np.ndarray, ...]  # piece that ends there, or -1
    maybe: tuple[np.ndarray, ...]  # which upper bits the keys have
    weights: np.ndarray
    bytes_ids: np.ndarray  # piece of each single byte
    bare: np.ndarray  # bytes that are no character with a piece of its own
    data: np.ndarray  # all pieces' bytes, one after another
    edges: np.ndarray


def load_pieces(model_file: str, sharpness: float = 1.0) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    A piece weighs 1 / (2 + its rank by score) to the power ``sharpness``: higher values
    favour common, long pieces, 0 makes all ways of the same length equally likely.
    """
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    by_byte, texts = np.zeros(256, np.int64), []
    usable = []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            by_byte[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(_SPACE_SIGN, " ").encode())
            if b" " not in texts[-1][1:]:
                usable.append(i)
    scores = np.array([model.get_score(i) for i in range(size)])
    weights = np.zeros(size)
    weights[np.argsort(-scores, kind="stable")] = -sharpness * np.log(2 + np.arange(size))
    known: dict[bytes, int] = {texts[i]: i for i in reversed(usable)}
    begins: list[dict[bytes, int]] = [{} for _ in range(max(map(len, known)) + 1)]
    for text in known:
        for n in range(1, len(text) + 1):
            begins[n][text[:n]] = known.get(text[:n], -1)
    keys, ids, maybe = [], [], np.zeros((len(begins) - 1, 1 << 20), bool)
    for n, table in enumerate(begins[1:], 1):
        sums, down = byte_sums(np.frombuffer(b"".join(table), np.uint8))
        at = np.arange(len(table)) * n
        key = mix((sums[at + n] - sums[at]) * down[at])
        order = np.argsort(key)
        keys.append(key[order])
        maybe[n - 1, key >> _UPPER] = True
        ids.append(np.fromiter(table.values(), np.int64, len(table))[order])
    edges = np.append(0, np.cumsum([len(x) for x in texts]))
    bare = np.array([bytes([b]) not in known for b in range(256)])
    return Pieces(tuple(keys), tuple(ids), tuple(maybe), weights, by_byte, bare, np.frombuffer(b"".join(texts), np.uint8), edges)


def _find(key: np.ndarray, keys: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``key`` whose value is in ``keys``, and where there; ``maybe`` marks the upper bits in use."""
    likely = np.flatnonzero(maybe[key >> _UPPER])
    at = np.minimum(np.searchsorted(keys, key[likely]), len(keys) - 1)
    same = keys[at] == key[likely]
    return likely[same], at[same]


def _lattice(data: np.ndarray, begins: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, ...]:
    """Ways into each place of stretches laid end to end: first way, running chances, lengths and pieces.

    ``begins`` are the stretches' first bytes. The chances of the ways into a place
    run up to 1; longer pieces, which are likelier, come first.
    """
    n = len(data)
    sizes = np.diff(np.append(begins, n))
    limit, origin = np.repeat(begins + sizes, sizes), np.repeat(begins, sizes)
    sums, down = byte_sums(data)
    start = np.arange(n)
    # Only bytes that are no piece of their own need to stand for themselves.
    bare = np.flatnonzero(pieces.bare[data])
    ends, lengths, found = [bare + 1], [np.ones(len(bare), np.int32)], [pieces.bytes_ids[data[bare]]]
    weights = [np.full(len(bare), _BYTE_WEIGHT)]
    for length, (keys, ids, maybe) in enumerate(zip(pieces.keys, pieces.ids, pieces.maybe), 1):
        start = start[start + length <= limit[start]]
        same, at = _find(mix((sums[start + length] - sums[start]) * down[start]), keys, maybe)
        start, piece = start[same], ids[at]
        full = piece >= 0
        ends.append(start[full] + length)
        lengths.append(np.full(full.sum(), length, np.int32))
        found.append(piece[full])
        weights.append(pieces.weights[piece[full]])
        if len(start) == 0:
            break
    end, length, piece, weight = (np.concatenate(x[::-1]) for x in (ends, lengths, found, weights))
    by_end = np.argsort(end, kind="stable")
    end, length, piece, weight = end[by_end], length[by_end], piece[by_end], weight[by_end]
    first = np.searchsorted(end, np.arange(1, n + 1))
    offset = end - origin[end - 1]
    order = np.argsort(offset.astype(np.uint16) if offset.max() < 1 << 16 else offset, kind="stable")
    steps = np.append(0, np.cumsum(np.bincount(offset)[1:]))
    total = np.zeros(n + 1)  # of place p: log weight of all ways from the stretch's first byte to p
    chance = np.zeros(len(end))
    for a, b in zip(steps[:-1], steps[1:]):
        way = order[a:b]
        here = end[way]
        before = weight[way]
        inner = length[way] < offset[way]
        before[inner] += total[here[inner] - length[way[inner]]]
        groups = np.flatnonzero(np.append(True, here[1:] != here[:-1]))
        each = np.diff(np.append(groups, b - a))
        most = np.maximum.reduceat(before, groups)
        share = np.exp(before - np.repeat(most, each))
        summed = np.add.reduceat(share, groups)
        total[here[groups]] = most + np.log(summed)
        running = np.cumsum(share / np.repeat(summed, each))
        running -= np.repeat(np.append(0, running[groups[1:] - 1]), each)
        running[groups + each - 1] = 1
        chance[way] = running
    return first, chance, length, piece


def sample_pieces(texts: pa.Array, row_keys: np.ndarray, pieces: Pieces) -> pa.ListArray:
    """One sampled segmentation of each text, as piece ids."""
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(offsets), np.int32)), pa.array([], pa.int32()))
    starts = np.union1d(np.flatnonzero(data == 32), offsets[:-1][np.diff(offsets) > 0])
    ends = np.append(starts[1:], len(data))
    sums, down = byte_sums(data)
    keys = mix((sums[ends] - sums[starts]) * down[starts])
    _, one, which = np.unique(keys, return_index=True, return_inverse=True)
    size = (ends - starts)[one]
    begins = np.append(0, np.cumsum(size))
    lay = np.repeat(starts[one] - begins[:-1], size) + np.arange(begins[-1])
    first_way, chance, length, piece = _lattice(data[lay], begins[:-1], pieces)
    # All stretches step back from their ends at once, until each has reached its first byte.
    owner = np.searchsorted(offsets, starts, side="right") - 1
    seed = mix(row_keys[owner] ^ mix((starts - offsets[owner]).astype(np.uint64)))
    active, at, first = np.arange(len(starts)), begins[1:][which], begins[:-1][which]
    taken, where = [], []
    step = 0
    while len(active):
        draw = (mix(seed[active] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
        way = first_way[at - 1]
        later = np.flatnonzero(chance[way] < draw)
        while len(later):
            way[later] += 1
            later = later[chance[way[later]] < draw[later]]
        taken.append(piece[way])
        at = at - length[way]
        where.append(starts[active] + at - first)
        going = at > first
        active, at, first = active[going], at[going], first[going]
        step += 1
    where, taken = np.concatenate(where), np.concatenate(taken)
    out = np.full(len(data), -1, np.int32)
    out[where] = taken
    filled = out >= 0
    counts = np.append(0, np.cumsum(filled))[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(counts), pa.array(out[filled]))


def join_pieces(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The text that each list of piece ids stands for."""
    flat = ids.flatten().to_numpy()
    size = np.diff(pieces.edges)[flat]
    ends = np.append(0, np.cumsum(size))
    data = pieces.data[np.repeat(pieces.edges[flat] - ends[:-1], size) + np.arange(ends[-1])]
    count = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    offsets = ends[count].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def encode(documents: DataFrame, model_file: str, row_key: Column, seed: int = 0) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of ``text``, and ``lossless``.

    ``lossless`` tells whether the pieces were decoded to the very text. Every row is
    kept; null and empty texts have no pieces. Rows with equal text and ``row_key``
    have equal pieces; a null key is one key. Columns of these names are replaced.
    ``model_file`` is read by the caller and sent to the tasks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    rows = documents.drop("piece_ids", "lossless")
    schema = StructType(rows.schema.fields).add("piece_ids", ArrayType(IntegerType())).add("lossless", BooleanType())

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, _CHUNK_BYTES):
            *columns, keys = batch.columns
            texts = batch.column("text").fill_null("")
            ids = sample_pieces(texts, keys.to_numpy().view(np.uint64), shared.value)
            lossless = pc.equal(join_pieces(ids, shared.value), texts)
            yield pa.record_batch([*columns, ids, lossless], schema.names)

    keyed = rows.withColumn("_row_key", F.xxhash64(row_key, F.lit(seed)))
    return keyed.mapInArrow(sample, schema)


def decode(encoded: DataFrame, model_file: str, column: str = "piece_ids", into: str = "text") -> DataFrame:
    """Put the text that ``column`` stands for in the column ``into``; a null list gives the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    @F.arrow_udf("string")
    def join(ids: pa.Array) -> pa.Array:
        return join_pieces(ids, shared.value)

    return encoded.withColumn(into, join(column))

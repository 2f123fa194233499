"""Words of whole Arrow text columns as NumPy arrays.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), taken
unchanged. Words are told apart by 64-bit keys that depend on nothing but their
bytes, so keys made in different tasks agree. All work is done on the column's
byte buffer at once; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Text bytes handled at once; a longer text is handled alone and whole.
CHUNK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.ones(256, bool)
_NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE ** i`` and its inverse modulo 2**64, for i below ``n``."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of some texts: byte ranges, keys, and the first word of each text."""

    data: np.ndarray  # the texts' UTF-8 bytes, one text after another
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_sums(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums whose differences give keys: of bytes a to b, ``mix((sums[b] - sums[a]) * down[a])``."""
    up, down = _powers(len(data) + 1)
    value = _BYTE_VALUE[_FOLD] if fold_case else _BYTE_VALUE
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[: len(data)], out=sums[1:])
    return sums, down


def split_words(texts: pa.Array, fold_case: bool = False, punctuation: bool = True) -> Words:
    """Words of each text; ``fold_case`` gives A-Z the keys of a-z.

    Without ``punctuation``, ASCII punctuation separates words like white space.
    """
    data, offsets = text_bytes(texts)
    space = (_IS_SPACE if punctuation else _NOT_ALPHANUMERIC)[data]
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= ~space[edges]
    ends[edges - 1] |= ~space[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums, down = byte_sums(data, fold_case)
    keys = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, offsets, starts, ends, keys, np.searchsorted(starts, offsets))


def grams(keys: np.ndarray, length: int) -> np.ndarray:
    """Keys of every run of ``length`` neighbouring words (text borders are not looked at)."""
    n = len(keys) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = keys[:n].copy()
    for j in range(1, length):
        out *= _GRAM
        out += keys[j : j + n]
    return mix(out)


def gram_starts(words: Words, length: int) -> np.ndarray:
    """Words at which a run of ``length`` words of one text starts."""
    last = np.repeat(words.first[1:] - length, words.counts)
    return np.flatnonzero(np.arange(len(last)) <= last)


def chunks(batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``size`` bytes of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column("text"))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def pack(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The parts of ``values`` between neighbouring ``cuts``, as bytes."""
    values = np.ascontiguousarray(values)
    view = memoryview(values).cast("B") if len(values) else memoryview(b"")
    size = values.itemsize
    return [bytes(view[a * size : b * size]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def unpack(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All packed values of a binary column, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words (a mark for every word), joined by single spaces."""
    at = np.flatnonzero(kept)
    owner = words.owner()[at]
    last = np.ones(len(at), bool)
    last[:-1] = owner[1:] != owner[:-1]
    # The byte after a word parts it from the next one.
    change = np.bincount(words.starts[at], minlength=len(words.data) + 2)
    change -= np.bincount(words.ends[at] + ~last, minlength=len(words.data) + 2)
    inside = np.cumsum(change[: len(words.data)]) > 0
    data = np.where(_IS_SPACE[words.data], np.uint8(32), words.data)[inside]
    offsets = np.append(0, np.cumsum(inside))[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def parts_for(rows: DataFrame) -> int:
    """Number of groups that keys are dealt to: a few for each shuffle partition."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

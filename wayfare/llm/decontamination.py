"""Finds passages of benchmark items in documents, edited copies included.

Texts are compared in lower case and without ASCII punctuation.
Runs of three words that an item shares with a document are its seeds. A run
that many documents contain says little, so only an item's rare runs count.
Around each seed the item and the passage are aligned word by word
(Smith-Waterman), which tolerates changed, missing and added words.

The benchmark is a query set: it is taken in blocks of bounded size, and each
block is sent to all tasks and compared with every document. No document text
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import chunks, gram_starts, grams, split_words

#: Words in a seed. Items with fewer words are never found.
SEED_WORDS = 3
#: A seed is rare if no more documents have it than so many times the item's median seed.
RARE_FACTOR = 4
#: Least alignment score, as a share of a whole verbatim copy's.
MIN_SHARE = 0.5
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20
#: Table cells that are aligned at once.
_CELLS = 2_000_000

MATCHES = "doc_id long, item_id long, share double, first_word long, end_word long"


@dataclass(frozen=True)
class BenchmarkBlock:
    """Items as word keys, and their rare seeds sorted by key."""

    ids: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray  # words before the seed in its item


def _blocks(benchmark: DataFrame) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The items, fetched a partition at a time and joined to blocks."""
    texts: list[tuple[int, str]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("item_id is not null and text is not null")
    for item, text in rows.distinct().toLocalIterator():
        texts.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield np.array([x[0] for x in texts]), pa.array([x[1] for x in texts], pa.string())
            texts, size = [], 0
    if texts:
        yield np.array([x[0] for x in texts]), pa.array([x[1] for x in texts], pa.string())


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places in ``keys`` whose value occurs in ``sorted_keys``."""
    if len(sorted_keys) == 0:
        return np.zeros(0, np.int64)
    # A table of the keys' upper bits rules most of them out cheaply.
    table = np.zeros(1 << 20, bool)
    table[sorted_keys >> np.uint64(44)] = True
    maybe = np.flatnonzero(table[keys >> np.uint64(44)])
    at = np.minimum(np.searchsorted(sorted_keys, keys[maybe]), len(sorted_keys) - 1)
    return maybe[sorted_keys[at] == keys[maybe]]


def _index(documents: DataFrame, ids: np.ndarray, texts: pa.Array) -> BenchmarkBlock:
    """Index a block's seeds, leaving out those common among all documents."""
    words = split_words(texts, punctuation=False)
    at = gram_starts(words, SEED_WORDS)
    keys = grams(words.keys, SEED_WORDS)[at]
    item = words.owner()[at]
    distinct, which = np.unique(keys, return_inverse=True)
    shared = documents.sparkSession.sparkContext.broadcast(distinct)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in chunks(batches):
            found = split_words(batch.column("text"), punctuation=False)
            starts = gram_starts(found, SEED_WORDS)
            seen = grams(found.keys, SEED_WORDS)[starts]
            hit = _find(shared.value, seen)
            place = np.searchsorted(shared.value, seen[hit])
            pairs = np.unique(found.owner()[starts[hit]] * len(total) + place)
            total += np.bincount(pairs % len(total), minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.record_batch({"seed": place, "documents": total[place]})

    totals = np.zeros(len(distinct), np.int64)
    if len(distinct):
        # One row for each seed of the block at most.
        counted = documents.select(F.lower("text").alias("text")).mapInArrow(count, "seed long, documents long").groupBy("seed")
        counted = counted.agg(F.sum("documents").alias("documents")).toArrow()
        totals[counted.column("seed").to_numpy()] = counted.column("documents").to_numpy()
    number = totals[which]
    order = np.lexsort((number, item))
    begin = np.searchsorted(item[order], np.arange(len(ids)))
    size = np.bincount(item, minlength=len(ids))
    median = np.zeros(len(ids), np.int64)
    full = size > 0
    median[full] = number[order][(begin + size // 2)[full]]
    rare = np.flatnonzero(number <= RARE_FACTOR * (1 + median[item]))
    rare = rare[np.argsort(keys[rare], kind="stable")]
    return BenchmarkBlock(
        ids, words.keys, words.first, keys[rare], item[rare], at[rare] - words.first[item[rare]]
    )


def _smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local score of each row pair, and the passage word where it ends.

    A match counts 1; a changed, missing or added word counts -1. Both inputs are
    padded with 0 and 1, which never match.
    """
    steps = np.arange(passages.shape[1], dtype=np.int32)
    row = np.zeros(passages.shape, np.int32)
    best = np.zeros(len(items), np.int32)
    end = np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        score = np.where(passages == items[:, i : i + 1], 1, -1).astype(np.int32)
        score[:, 1:] += row[:, :-1]
        np.maximum(score, row - 1, out=score)
        np.maximum(score, 0, out=score)
        # Words added to the passage: each costs 1 from the best cell on the left.
        row = np.maximum.accumulate(score + steps, axis=1) - steps
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        better = value > best
        best[better], end[better] = value[better], top[better] + 1
    return best, end


def _spans(keys: np.ndarray, begin: np.ndarray, end: np.ndarray, width: int, empty: int) -> np.ndarray:
    """Rows of ``keys[begin:end]``, padded to ``width``."""
    at = begin[:, None] + np.arange(width)
    inside = at < end[:, None]
    return np.where(inside, keys[np.where(inside, at, 0)], np.uint64(empty))


def _matches(texts: pa.Array, block: BenchmarkBlock) -> tuple[np.ndarray, ...]:
    """Row, item, share, first and end word of each passage over ``MIN_SHARE``."""
    words = split_words(texts, punctuation=False)
    starts = gram_starts(words, SEED_WORDS)
    seen = grams(words.keys, SEED_WORDS)[starts]
    hit = _find(block.seeds, seen)
    low = np.searchsorted(block.seeds, seen[hit])
    many = np.searchsorted(block.seeds, seen[hit], side="right") - low
    place = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    word = np.repeat(starts[hit], many)
    row, item = words.owner()[word], block.seed_item[place]
    length = np.diff(block.first)[item]
    slack = length // 4 + SEED_WORDS
    # Seeds of one copy lie near one diagonal; each stripe of diagonals is aligned once.
    diagonal = word - block.seed_at[place]
    stripe = diagonal // slack
    _, one = np.unique(np.stack([row, item, stripe]), axis=1, return_index=True)
    row, item, length, slack, stripe = (x[one] for x in (row, item, length, slack, stripe))
    begin = np.maximum(stripe * slack - slack, words.first[row])
    end = np.minimum(stripe * slack + length + 2 * slack, words.first[row + 1])
    share, stop = np.zeros(len(row)), np.zeros(len(row), np.int64)
    start = np.zeros(len(row), np.int64)
    order = np.argsort(length, kind="stable")
    at = 0
    while at < len(order):
        size = 1
        while at + size < len(order) and (size + 1) * 2 * length[order[min(at + size, len(order) - 1)]] ** 2 < _CELLS:
            size = min(2 * size, len(order) - at)
        part = order[at : at + size]
        first = block.first[item[part]]
        a = _spans(block.keys, first, first + length[part], int(length[part].max()), 0)
        b = _spans(words.keys, begin[part], end[part], int((end - begin)[part].max()), 1)
        score, last = _smith_waterman(a, b)
        share[part], stop[part] = score / length[part], begin[part] + last
        near = np.flatnonzero(share[part] >= MIN_SHARE)
        if len(near):
            # Read backwards from its end, the same alignment ends where the passage starts.
            b = np.where(np.arange(b.shape[1]) < last[near, None], b[near], np.uint64(1))
            _, first_word = _smith_waterman(a[near, ::-1], b[:, ::-1])
            start[part[near]] = begin[part[near]] + b.shape[1] - first_word
        at += size
    kept = np.flatnonzero(share >= MIN_SHARE)
    row = row[kept]
    return row, item[kept], share[kept], start[kept] - words.first[row], stop[kept] - words.first[row]


def benchmark_blocks(documents: DataFrame, benchmark: DataFrame) -> list[BenchmarkBlock]:
    """Index ``benchmark`` (item_id, text) for a search through ``documents``."""
    return [_index(documents, ids, texts) for ids, texts in _blocks(benchmark)]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items of which they hold a copy.

    Returns doc_id, item_id, ``share`` (the best alignment's score; 1 is a verbatim
    copy of the whole item) and the passage's place in the document, in words.
    Rows with a null id or text on either side match nothing. Repeated rows
    count once.
    """
    spark = documents.sparkSession
    found = []
    for block in benchmark_blocks(documents, benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                row, item, share, start, end = _matches(batch.column("text"), shared.value)
                ids = batch.column("doc_id").to_numpy()[row]
                columns = (ids, shared.value.ids[item], share, start, end)
                names = ("doc_id", "item_id", "share", "first_word", "end_word")
                yield pa.record_batch(dict(zip(names, columns)))

        rows = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).where("doc_id is not null")
        found.append(rows.mapInArrow(search, MATCHES))
    if not found:
        return spark.createDataFrame([], MATCHES)
    place = F.max_by(F.struct("first_word", "end_word"), F.struct("share", -F.col("first_word")))
    pairs = reduce(DataFrame.union, found).groupBy("doc_id", "item_id")
    return pairs.agg(F.max("share").alias("share"), place.alias("place")).select(
        "doc_id", "item_id", "share", "place.*"
    )


def with_benchmark_share(documents: DataFrame, benchmark: DataFrame, column: str = "benchmark_share") -> DataFrame:
    """Add ``column``: the highest share of any benchmark item in the text, 0 if none reaches ``MIN_SHARE``.

    Every row is kept; null text has 0. A column of that name is replaced.
    """
    scores = [_best_share(documents, block) for block in benchmark_blocks(documents, benchmark)]
    return documents.withColumn(column, F.greatest(F.lit(0.0), F.lit(0.0), *scores))


def _best_share(documents: DataFrame, block: BenchmarkBlock) -> Column:
    shared = documents.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("double")
    def best(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for batch in chunks([pa.record_batch({"text": texts})]):
            top = np.zeros(batch.num_rows)
            row, _, share, _, _ = _matches(batch.column("text"), shared.value)
            np.maximum.at(top, row, share)
            out.append(top)
        return pa.array(np.concatenate(out))

    return best(F.lower("text"))

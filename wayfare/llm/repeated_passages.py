"""Removes word passages that already stand earlier in the corpus.

A window of words is a repeat if the same words also start earlier: in a
document with a smaller doc_id, or earlier in the same one. Comparing every
window of full length would move the whole corpus, so the search doubles the
length level by level. At each level a window is stood for by its smallest run
of that length; equal windows have equal smallest runs. Only windows whose run
occurs again are looked at in the next level, which asks for twice the length,
and the last level compares the surviving windows themselves.

At each level tasks send keys to the key's own group, after settling among
themselves what occurs twice within a task. So a passage that a third of all
documents share reaches its group once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import chunks, gram_starts, grams, join_words, pack, parts_for, split_words, unpack

#: Runs shorter than this repeat by chance too often to rule windows out.
SHORTEST_RUN = 5

_RECORDS = {"docs": np.int64, "versions": np.int32, "starts": np.int32, "sizes": np.uint8, "keys": np.uint64}
_SENT = "part int, settled boolean, " + ", ".join(f"{name} binary" for name in _RECORDS)
_SPANS = "doc_id long, version int, start int, end int"


def _levels(window: int) -> list[int]:
    """Run lengths to look at, each twice the one before, below ``window``."""
    length, out = window, []
    while length % 2 == 0 and length // 2 >= SHORTEST_RUN:
        length //= 2
        out.insert(0, length)
    return out


def _smallest_runs(keys: np.ndarray, run: int, window: int) -> np.ndarray:
    """For each window, the word at which its smallest run of ``run`` words starts."""
    values = grams(keys, run)
    n = len(values) - (window - run)
    at = np.arange(len(values))
    reach, best = 1, at
    while reach < window - run + 1:
        step = min(reach, window - run + 1 - reach)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best[:n]


def _in_spans(spans: pa.ListArray, first: np.ndarray, n_words: int, beyond: int = 0) -> np.ndarray:
    """Marks the words of each text that lie in its spans; ``beyond`` lengthens every span."""
    spans = spans.combine_chunks() if isinstance(spans, pa.ChunkedArray) else spans
    flat, base = spans.flatten(), np.repeat(first[:-1], spans.value_lengths().fill_null(0).to_numpy())
    change = np.bincount(base + flat.field("start").to_numpy(), minlength=n_words + 1)
    change -= np.bincount(base + flat.field("end").to_numpy() + beyond, minlength=n_words + 1)
    return np.cumsum(change[:-1]) > 0


def _send(part: np.ndarray, settled: bool, records: dict[str, np.ndarray], key_counts: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its records packed in their present order."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.append(True, part[order][1:] != part[order][:-1])) if len(part) else np.zeros(0, int)
    edges = np.append(cuts, len(part))
    columns = {"part": part[order][cuts].astype(np.int32), "settled": np.full(len(cuts), settled)}
    for name, kind in _RECORDS.items():
        if name != "keys":
            columns[name] = pa.array(pack(records[name][order].astype(kind), edges), pa.binary())
    ends = np.cumsum(key_counts)
    moved = key_counts[order]
    at = np.repeat((ends - key_counts)[order] - (np.cumsum(moved) - moved), moved) + np.arange(moved.sum())
    key_edges = np.append(0, np.cumsum(moved))[edges]
    columns["keys"] = pa.array(pack(records["keys"][at], key_edges), pa.binary())
    return pa.record_batch(columns)


def _merged(docs: np.ndarray, versions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Spans, with those of a document that touch each other made one."""
    order = np.lexsort((starts, versions, docs))
    docs, versions, starts, ends = docs[order], versions[order], starts[order], ends[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1]) | (starts[1:] > ends[:-1])
    at = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, at) if len(at) else ends
    return pa.table(
        {
            "doc_id": docs[at],
            "version": versions[at].astype(np.int32),
            "start": starts[at].astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _search(documents: DataFrame, window: int, run: int, last: bool) -> DataFrame:
    """Spans of windows (by their first words) that a level leaves.

    ``documents`` has doc_id, version, text and, after the first level, the spans
    left by the level before. Below the last level a window is left if its
    smallest run of ``run`` words occurs elsewhere; in the last level, if the
    window itself also starts earlier.
    """
    parts = parts_for(documents)
    later = "spans" in documents.columns

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            alive = gram_starts(words, window)
            alive = alive[batch.column("doc_id").is_valid().to_numpy(False)[words.owner()[alive]]]
            if later:
                alive = alive[_in_spans(batch.column("spans"), words.first, len(words.keys))[alive]]
            if len(alive) == 0:
                continue
            anchor = _smallest_runs(words.keys, run, window)[alive]
            part = (grams(words.keys, run)[anchor] % np.uint64(parts)).astype(np.int64)
            if last:
                begin, size, keys = alive, np.ones(len(alive), np.int64), grams(words.keys, window)[alive]
            else:
                one = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                final = np.append(one[1:], len(anchor)) - 1
                begin, size = alive[one], alive[final] - alive[one] + 1
                part, keys = part[one], grams(words.keys, run)[anchor[one]]
            owner = words.owner()[begin]
            docs, versions = batch.column("doc_id").fill_null(0).to_numpy()[owner], batch.column("version").to_numpy()[owner]
            starts = begin - words.first[owner]
            order = np.lexsort((starts, docs, keys))
            same = np.zeros(len(order), bool)
            same[1:] = keys[order][1:] == keys[order][:-1]
            group = np.cumsum(~same) - 1
            top = order[np.flatnonzero(~same)][group]
            settled, asked = np.zeros(len(order), bool), np.ones(len(order), bool)
            if last:
                settled[order] = (docs[order] != docs[top]) | (starts[order] != starts[top])
                asked = ~settled
            else:
                settled[order] = np.bincount(group)[group] > 1
                asked[order] = ~same
            records = {"docs": docs, "versions": versions, "starts": starts, "sizes": size, "keys": keys}
            if settled.any():
                done = {name: x[settled] for name, x in records.items()}
                yield _send(part[settled], True, done, np.zeros(settled.sum(), np.int64))
            # A run that this task has seen twice is sent without windows, for other tasks to know of.
            records["sizes"] = np.where(settled, 0, size)
            asked = np.flatnonzero(asked)
            records = {name: x[asked] for name, x in records.items()}
            part, count = part[asked], np.ones(len(asked), np.int64)
            if last:  # neighbouring windows of one part share a record
                new = np.ones(len(asked), bool)
                new[1:] = (begin[asked][1:] != begin[asked][:-1] + 1) | (part[1:] != part[:-1])
                new[1:] |= owner[asked][1:] != owner[asked][:-1]
                at = np.flatnonzero(new)
                count = np.diff(np.append(at, len(asked)))
                at = np.repeat(at, -(-count // 255)) + 255 * _steps(-(-count // 255))
                count = np.diff(np.append(at, len(asked)))
                part = part[at]
                records = {name: x if name == "keys" else x[at] for name, x in records.items()} | {"sizes": count}
            yield _send(part, False, records, count)

    def decide(rows: pa.Table) -> pa.Table:
        known, asked = (rows.filter(pc.equal(rows.column("settled"), x)) for x in (True, False))
        known, asked = (
            {name: unpack(t.column(name), kind) for name, kind in _RECORDS.items()} for t in (known, asked)
        )
        size = asked["sizes"].astype(np.int64)
        docs, versions, starts = asked["docs"], asked["versions"], asked["starts"].astype(np.int64)
        keys = asked["keys"]
        if last:
            docs, versions = np.repeat(docs, size), np.repeat(versions, size)
            starts = np.repeat(starts, size) + _steps(size)
            size = np.ones(len(docs), np.int64)
        order = np.lexsort((starts, docs, keys))
        same = np.zeros(len(order), bool)
        same[1:] = keys[order][1:] == keys[order][:-1]
        group = np.cumsum(~same) - 1
        if last:
            top = order[np.flatnonzero(~same)][group]
            left = order[(docs[order] != docs[top]) | (starts[order] != starts[top])]
        else:
            many = np.bincount(group) > 1
            many |= np.bincount(group, size[order] == 0) > 0
            left = order[many[group] & (size[order] > 0)]
        starts = np.append(starts[left], known["starts"])
        return _merged(
            np.append(docs[left], known["docs"]),
            np.append(versions[left], known["versions"]),
            starts,
            starts + np.append(size[left], known["sizes"]),
        )

    found = documents.mapInArrow(collect, _SENT)
    return found.groupBy("part").applyInArrow(decide, _SPANS)


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Take from each text the words inside windows that also start earlier.

    ``documents`` has doc_id and text; other columns are left out. Returns a row
    for each row: doc_id, n_words, n_removed and ``kept_text`` (the words left,
    joined by single spaces). Windows are judged on the texts as given, not on
    what is left of them. Null text has no words. A row without doc_id has no
    place in the order: it loses nothing and takes nothing from others. Rows that
    share a doc_id are versions of one document, of which none comes first.
    """
    levels = _levels(window) or [window]
    base = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("version")
    )

    def joined(spans: DataFrame) -> DataFrame:
        spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        # The same exchange of the texts serves every level.
        return base.join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left")

    left = base
    for run in levels:
        left = joined(_search(left, window, run, last=False))
    left = joined(_search(left, window, levels[-1], last=True))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            removed = _in_spans(batch.column("spans"), words.first, len(words.keys), window - 1)
            total = np.append(0, np.cumsum(removed))[words.first]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": words.counts,
                    "n_removed": np.diff(total),
                    "kept_text": join_words(words, ~removed),
                }
            )

    return left.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )

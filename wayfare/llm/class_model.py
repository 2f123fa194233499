"""Scores texts with a class-based bigram language model learnt from the corpus.

Every word of the training texts belongs to a class, chosen by the words that it
stands next to:

1. An exchange clustering assigns the commonest words, one by one, so that the
   class of a word tells as much as it can about the next word's.
2. In rounds over the corpus, all common words count the classes of their
   neighbours, and each moves to the class that explains them best.
3. All rarer words are gathered by word, and each joins the class that fits best
   what it follows. Their number has no limit, so their classes and counts never
   leave the groups that they are gathered in.

A text's probability is the product of its class transitions and of each word's
share of its class. As the word before, a rarer word stands for all words with its
last letters, since its own class is known in its group only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import Words, chunks, pack, parts_for, split_words, unpack

#: Commonest words, whose counts and classes all tasks know.
COMMON_WORDS = 30_000
#: Commonest words that the exchange moves one by one.
EXCHANGED_WORDS = 500
ENDINGS = 256
CLASSES = 48
#: Rounds in which all common words choose their classes anew.
ROUNDS = 3
#: Weight, in words seen, of a word's ending in the choice of its class.
ENDING_WEIGHT = 2.0
#: Added to each word's count, for words that the training texts lack.
PRIOR = 0.1
#: Weight, in transitions, of a class's overall share in what follows each class.
BACK_OFF = 10.0
_UNITS = EXCHANGED_WORDS + ENDINGS + 1
#: Steps of a log-likelihood. Sums of whole numbers don't depend on their order, so all tasks choose alike.
_STEPS = 1000

_TOTALS = np.dtype(
    [("row", "i8"), ("doc_id", "i8"), ("no_id", "i4"), ("held_out", "i4"), ("tokens", "i8"), ("known", "i8"), ("base", "f8"), ("score", "f8")]
)
_RARE = np.dtype([("row", "i8"), ("known", "i4"), ("base", "f8"), ("score", "f8")])


@dataclass(frozen=True)
class ClassModel:
    """Units are the common words in the order of ``keys``, then the endings of all others, then a text's end."""

    keys: np.ndarray  # of common words, sorted
    counts: np.ndarray
    classes: np.ndarray  # of units
    fits: np.ndarray  # log-likelihood of a word of each class (column) after each class, in steps
    ending_fits: np.ndarray  # the same of each ending's words
    transitions: np.ndarray  # log10 of what follows each class
    shares: np.ndarray  # log10 of each class's size, by which its words' counts are divided
    tokens: int
    ends: int  # training texts, each of which has one end
    size: float  # what a word's count is divided by without classes


def _endings(words: Words) -> np.ndarray:
    last = words.data[words.ends - 1].astype(np.int64) | 32
    other = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64) | 32
    return (last * 37 + other) % ENDINGS


def _count_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Common words with their counts and endings, from the commonest on, and the number of all distinct words."""
    parts = parts_for(texts)
    most = 2 * COMMON_WORDS // parts + 50

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), fold_case=True)
            keys, one, number = np.unique(words.keys, return_index=True, return_counts=True)
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            columns = {"keys": keys, "counts": number.astype(np.int32), "endings": _endings(words)[one].astype(np.uint8)}
            packed = {name: pa.array(pack(x[order], edges), pa.binary()) for name, x in columns.items()}
            yield pa.record_batch({"part": pa.array(np.arange(parts, dtype=np.int32))} | packed)

    def total(rows: pa.Table) -> pa.Table:
        keys, one, which = np.unique(unpack(rows.column("keys"), np.uint64), return_index=True, return_inverse=True)
        number = np.bincount(which, unpack(rows.column("counts"), np.int32), len(keys)).astype(np.int64)
        ending = unpack(rows.column("endings"), np.uint8)[one].astype(np.int64)
        # Keys are spread evenly, so the corpus's commonest words are among the commonest of each part.
        top = np.lexsort((keys, -number))[:most]
        columns = {"keys": keys[top], "counts": number[top], "endings": ending[top]}
        packed = {name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()}
        return pa.table(packed | {"distinct": pa.array([len(keys)])})

    dealt = texts.mapInArrow(deal, "part int, keys binary, counts binary, endings binary")
    # A row for each part; all of them hold about twice COMMON_WORDS words.
    rows = dealt.groupBy("part").applyInArrow(total, "keys binary, counts binary, endings binary, distinct long").toArrow()
    keys, counts, endings = unpack(rows["keys"], np.uint64), unpack(rows["counts"], np.int64), unpack(rows["endings"], np.int64)
    top = np.lexsort((keys, -counts))[:COMMON_WORDS]
    return keys[top], counts[top], endings[top], int(rows["distinct"].to_numpy().sum())


def _place(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Place of each key among the ``common`` ones, -1 if it is none of them."""
    if len(common) == 0:
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
    return np.where(common[at] == keys, at, -1)


def _with_ends(words: Words, values: np.ndarray, end: int) -> np.ndarray:
    """Values of all words, with ``end`` after each text."""
    return np.insert(values, words.first[1:], end)


def _units(words: Words, keys: np.ndarray) -> np.ndarray:
    place = _place(words.keys, keys)
    return np.where(place >= 0, place, len(keys) + _endings(words))


def _count_neighbours(texts: DataFrame, keys: np.ndarray, rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How often units of each of ``rows`` stand after (0) and before (1) units of each of ``groups``."""
    shared = texts.sparkSession.sparkContext.broadcast((keys, rows, groups))
    height, width = int(rows.max()) + 1, int(groups.max()) + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows, groups = shared.value
        end = len(groups) - 1
        total = np.zeros(height * 2 * width, np.int64)
        for batch in chunks(batches):
            words = split_words(batch.column("text"), fold_case=True)
            unit = _with_ends(words, _units(words, keys), end)
            last = np.append(end, unit[:-1])
            after, before = rows[unit] * 2 * width + groups[last], (rows[last] * 2 + 1) * width + groups[unit]
            total += np.bincount(np.append(after, before), minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.record_batch({"cell": cell, "number": total[cell]})

    return _sum_cells(texts.mapInArrow(count, "cell long, number long"), height * 2 * width).reshape(height, 2, width)


def _sum_cells(rows: DataFrame, size: int) -> np.ndarray:
    """A table of fixed ``size`` from its cells' parts."""
    rows = rows.groupBy("cell").agg(F.sum("number").alias("number")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows["cell"].to_numpy()] = rows["number"].to_numpy()
    return out


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Assign units to classes so that neighbouring classes tell most about each other.

    ``pairs[a, b]`` counts b after a. Units start dealt by frequency; then each in turn
    moves to the class that raises the model's likelihood most, until none moves.
    """
    gain = lambda x: x * np.log(np.maximum(x, 1))
    often = np.argsort(-(pairs.sum(axis=0) + pairs.sum(axis=1)), kind="stable")
    label = np.empty(len(pairs), np.int64)
    label[often] = np.arange(len(pairs)) % classes
    member = np.eye(classes, dtype=np.int64)[label]
    table = member.T @ pairs @ member
    starts, ends = table.sum(axis=1), table.sum(axis=0)
    moved = True
    while moved:  # each move raises the likelihood, so this ends
        moved = False
        for unit in often:
            after = np.bincount(label, pairs[unit], classes).astype(np.int64)
            before = np.bincount(label, pairs[:, unit], classes).astype(np.int64)
            if not after.any() and not before.any():
                continue
            old, own = label[unit], pairs[unit, unit]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            better = (gain(table + after) - gain(table)).sum(axis=1) + (gain(table + before[:, None]) - gain(table)).sum(axis=0)
            diagonal = table.diagonal()
            better -= gain(diagonal + after) + gain(diagonal + before) - gain(diagonal)
            better += gain(diagonal + after + before + own)
            for totals, count in ((starts, pairs[unit].sum()), (ends, pairs[:, unit].sum())):
                totals[old] -= count
                better -= gain(totals + count) - gain(totals)
            new = int(better.argmax()) if better.max() > better[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            starts[new] += pairs[unit].sum()
            ends[new] += pairs[:, unit].sum()
            label[unit], moved = new, moved or new != old
    return label


def _fits(follows: np.ndarray) -> np.ndarray:
    """Log-likelihood, in steps, of a word of each class after each class, for a word of given frequency."""
    share = (follows.sum(axis=0) + 1) / (follows.sum() + len(follows))
    chance = (follows + BACK_OFF * share) / (follows.sum(axis=1, keepdims=True) + BACK_OFF)
    return np.rint(_STEPS * np.log(chance / share))


def _move_words(near: np.ndarray, classes: np.ndarray, endings: np.ndarray, exchanged: np.ndarray) -> tuple[np.ndarray, ...]:
    """Best class of each unit given its neighbours' classes, with the fits of classes and endings."""
    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows.T, classes, near[:, 0])
    fits = _fits(follows)
    kin = near[len(endings) : -1].astype(np.float64)
    np.add.at(kin, endings[~exchanged], near[: len(endings)][~exchanged])
    mean = lambda x: x / np.maximum(kin[:, 0].sum(axis=1, keepdims=True), 1)
    ending_fits = np.rint(ENDING_WEIGHT * mean(kin[:, 0] @ fits))
    both = np.concatenate([near[: len(endings)], kin, near[-1:]])
    score = both[:, 0] @ fits + both[:, 1] @ fits.T
    score[: len(endings)] += ENDING_WEIGHT * mean(kin[:, 0] @ fits + kin[:, 1] @ fits.T)[endings]
    best = score.argmax(axis=1)
    return np.where(score.max(axis=1) > score[np.arange(len(score)), classes], best, classes), fits, ending_fits


def _choose_classes(word: np.ndarray, before: np.ndarray, endings: np.ndarray, fits: np.ndarray, ending_fits: np.ndarray) -> np.ndarray:
    """Class of each word with the given ``endings``, from the classes ``before`` its occurrences."""
    best, top = np.zeros(len(endings), np.int64), np.full(len(endings), -np.inf)
    for label in range(CLASSES):
        score = np.bincount(word, fits[before, label], len(endings)) + ending_fits[endings, label]
        better = score > top
        best[better], top[better] = label, score[better]
    return best


def _count_transitions(texts: DataFrame, keys: np.ndarray, classes: np.ndarray, fits: np.ndarray, ending_fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other one, and the distinct rarer words of each class."""
    shared = texts.sparkSession.sparkContext.broadcast((keys, classes, fits, ending_fits))
    parts = parts_for(texts)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, classes = shared.value[:2]
        for batch in chunks(batches):
            words = split_words(batch.column("text"), fold_case=True)
            unit = _with_ends(words, _units(words, keys), len(classes) - 1)
            before = classes[np.append(len(classes) - 1, unit[:-1])]
            rare = (unit >= len(keys)) & (unit < len(classes) - 1)
            follows = np.bincount(before[~rare] * CLASSES + classes[unit[~rare]], minlength=CLASSES**2)
            key = words.keys[rare[_with_ends(words, np.ones(len(words.keys), bool), False)]]
            part = (key % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            columns = {"keys": key, "before": before[rare].astype(np.uint8), "endings": (unit[rare] - len(keys)).astype(np.uint8)}
            packed = {name: pa.array(pack(x[order], edges), pa.binary()) for name, x in columns.items()}
            known = [b""] * parts
            known[TaskContext.get().partitionId() % parts] = follows.astype(np.int64).tobytes()
            yield pa.record_batch({"part": pa.array(np.arange(parts, dtype=np.int32))} | packed | {"follows": pa.array(known, pa.binary())})

    def settle(rows: pa.Table) -> pa.Table:
        total = np.zeros(CLASSES**2 + CLASSES, np.int64)
        total[: CLASSES**2] = unpack(rows.column("follows"), np.int64).reshape(-1, CLASSES**2).sum(axis=0)
        before = unpack(rows.column("before"), np.uint8).astype(np.int64)
        _, one, word = np.unique(unpack(rows.column("keys"), np.uint64), return_index=True, return_inverse=True)
        label = _choose_classes(word, before, unpack(rows.column("endings"), np.uint8)[one], *shared.value[2:])
        total[: CLASSES**2] += np.bincount(before * CLASSES + label[word], minlength=CLASSES**2)
        total[CLASSES**2 :] = np.bincount(label, minlength=CLASSES)
        cell = np.flatnonzero(total)
        return pa.table({"cell": cell, "number": total[cell]})

    dealt = texts.mapInArrow(deal, "part int, keys binary, before binary, endings binary, follows binary")
    total = _sum_cells(dealt.groupBy("part").applyInArrow(settle, "cell long, number long"), CLASSES**2 + CLASSES)
    return total[: CLASSES**2].reshape(CLASSES, CLASSES), total[CLASSES**2 :]


def train(documents: DataFrame) -> ClassModel:
    """Learn a model from all texts of ``documents``; null counts as the empty text."""
    texts = documents.select("text")
    keys, counts, endings, distinct = _count_words(texts)
    rank = np.argsort(keys)
    keys, counts, endings, exchanged = keys[rank], counts[rank], endings[rank], rank < EXCHANGED_WORDS
    groups = np.concatenate([np.where(exchanged, rank, EXCHANGED_WORDS + endings), np.arange(EXCHANGED_WORDS, _UNITS)])
    classes = exchange_classes(_count_neighbours(texts, keys, groups, groups)[:, 1])[groups]
    for _ in range(ROUNDS):
        near = _count_neighbours(texts, keys, np.arange(len(classes)), classes)
        near = np.pad(near, ((0, 0), (0, 0), (0, CLASSES - near.shape[2])))  # the last classes may be empty
        classes, fits, ending_fits = _move_words(near, classes, endings, exchanged)
    follows, rare = _count_transitions(texts, keys, classes, fits, ending_fits)
    share = (follows.sum(axis=0) + 1) / (follows.sum() + CLASSES)
    transitions = np.log10((follows + BACK_OFF * share) / (follows.sum(axis=1, keepdims=True) + BACK_OFF))
    ends = int(near[-1, 0].sum())
    words = rare + np.bincount(classes[: len(keys)], minlength=CLASSES)
    words[classes[-1]] += ends > 0
    size = follows.sum(axis=0) + PRIOR * (words + 1)
    tokens = int(follows.sum())
    total = tokens + PRIOR * (distinct + (ends > 0) + 1)
    return ClassModel(keys, counts, classes, fits, ending_fits, transitions, np.log10(size), tokens, ends, total)


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows for which ``held_out`` is false, and score all.

    ``documents`` has doc_id and text. Returns a row for each row: doc_id, held_out,
    n_tokens (words and one end), n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability without classes) and score (with
    them). Null text is empty; a null ``held_out`` counts as false.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(rows.where("not held_out"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    parts = parts_for(documents) // 4

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, next_row = shared.value, TaskContext.get().partitionId() << 36
        end = len(m.classes) - 1
        for batch in chunks(batches):
            words = split_words(batch.column("text"), fold_case=True)
            unit, owner = _units(words, m.keys), words.owner()
            common = unit < len(m.keys)
            label = _with_ends(words, m.classes[unit], m.classes[end])
            before = np.append(m.classes[end], label[:-1])
            # Rarer words' own classes are found where they are gathered.
            own = _with_ends(words, common, True)
            step = np.where(own, m.transitions[before, label] - m.shares[label], 0.0)
            value = np.zeros(len(unit))
            value[common] = np.log10(m.counts[unit[common]] + PRIOR)
            end_value = np.log10(m.ends + PRIOR)
            n = batch.num_rows
            out = np.zeros(n, _TOTALS)
            out["row"] = next_row + np.arange(n)
            next_row += n
            ids = batch.column("doc_id")
            out["doc_id"], out["no_id"] = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(False)
            out["held_out"] = batch.column("held_out").to_numpy(False)
            out["tokens"] = words.counts + 1
            out["known"] = np.bincount(owner, common, n) + (m.ends > 0)
            by_word = np.bincount(owner, value, n) + end_value
            out["base"] = by_word - out["tokens"] * np.log10(m.size)
            edges = words.first + np.arange(n + 1)
            steps = np.append(0, np.cumsum(step))[edges]
            out["score"] = by_word + np.diff(steps)
            rare = np.flatnonzero(~common)
            keys, owner = words.keys[rare], out["row"][owner[rare]]
            context = np.stack([before[~own], unit[rare] - len(m.keys)], axis=1).astype(np.uint8)
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            trains = (out["held_out"] == 0)[owner - out["row"][0]]
            by_part = np.argsort(out["row"] % parts, kind="stable")
            row_edges = np.searchsorted((out["row"] % parts)[by_part], np.arange(parts + 1))
            yield pa.record_batch(
                {
                    "part": pa.array(np.arange(parts, dtype=np.int32)),
                    "totals": pa.array(_pack_records(out[by_part], row_edges), pa.binary()),
                    "keys": pa.array(pack(keys[order], edges), pa.binary()),
                    "rows": pa.array(pack(owner[order], edges), pa.binary()),
                    "trains": pa.array(pack(trains[order].astype(np.uint8), edges), pa.binary()),
                    "context": pa.array(pack(context[order].view(np.uint16)[:, 0], edges), pa.binary()),
                }
            )

    def look_up(rows: pa.Table) -> pa.Table:
        m = shared.value
        keys, owner = unpack(rows.column("keys"), np.uint64), unpack(rows.column("rows"), np.int64)
        trains = unpack(rows.column("trains"), np.uint8) > 0
        before, endings = unpack(rows.column("context"), np.uint8).reshape(-1, 2).astype(np.int64).T
        _, one, word = np.unique(keys, return_index=True, return_inverse=True)
        label = _choose_classes(word[trains], before[trains], endings[one], m.fits, m.ending_fits)[word]
        count = np.bincount(word[trains], minlength=len(one))[word]
        value = np.log10(count + PRIOR)
        found, of = np.unique(owner, return_inverse=True)
        out = np.zeros(len(found), _RARE)
        out["row"], out["known"] = found, np.bincount(of, count > 0, len(found))
        out["base"] = np.bincount(of, value, len(found))
        out["score"] = np.bincount(of, value + m.transitions[before, label] - m.shares[label], len(found))
        out = out[np.argsort(found % parts, kind="stable")]
        packed = _pack_records(out, np.searchsorted(out["row"] % parts, np.arange(parts + 1)))
        part = rows.column("part")[0].as_py()
        totals = [b"".join(rows.column("totals").to_pylist()) if k == part else b"" for k in range(parts)]
        return pa.table(
            {"part": pa.array(np.arange(parts, dtype=np.int32)), "totals": pa.array(totals, pa.binary()), "rare": pa.array(packed, pa.binary())}
        )

    def total(rows: pa.Table) -> pa.Table:
        out = np.sort(unpack(rows.column("totals"), _TOTALS), order="row")
        rare = unpack(rows.column("rare"), _RARE)
        at = np.searchsorted(out["row"], rare["row"])
        base, score = (np.bincount(at, rare[name], len(out)) for name in ("base", "score"))
        return pa.table(
            {
                "doc_id": pa.array(out["doc_id"], mask=out["no_id"] > 0),
                "held_out": out["held_out"] > 0,
                "n_tokens": out["tokens"],
                "n_known": out["known"] + np.bincount(at, rare["known"], len(out)).astype(np.int64),
                "train_tokens": np.full(len(out), model_tokens),
                "base_score": out["base"] + base,
                "score": out["score"] + score,
            }
        )

    model_tokens = model.tokens
    dealt = rows.mapInArrow(score, "part int, totals binary, keys binary, rows binary, trains binary, context binary")
    looked_up = dealt.groupBy("part").applyInArrow(look_up, "part int, totals binary, rare binary")
    return looked_up.groupBy("part").applyInArrow(
        total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def _pack_records(records: np.ndarray, edges: np.ndarray) -> list[bytes]:
    return [records[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]

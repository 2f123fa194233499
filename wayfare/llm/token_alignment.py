"""Aligns the tokens of two tokenizers and counts which of them stand for the same text.

A byte-pair tokenizer (A) and a SentencePiece one (B) cut a text at different places.
Wherever both end a token, a group of tokens of each covers the same bytes; inside it,
tokens that share bytes are linked. How many documents link a pair of ids tells which
tokens of one vocabulary match which of the other, for example to carry embeddings over.

Distinct pairs get consecutive numbers from a minimal perfect hash function, so counts are
plain vectors: tasks sum them up in a tree, and no pair needs an entry in a dictionary.
The pairs are kept by number as well, which tells a pair that was never counted. A second
pass aligns the documents again and looks their pairs up. The table of pairs grows with
the two vocabularies, not with the corpus.

Both tokenizers end a token before each space that follows a visible character. Texts are
cut there, and each distinct part is aligned once per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.training_order import SPLIT, load_ranks
from wayfare.llm.words import chunks, mix, pack, text_bytes, unpack
from wayfare.workspace import work_dir

#: Parts that the pairs are dealt to by a hash, each with a hash function of its own.
PARTS = 64
#: Vectors that one task adds up.
FAN_IN = 16
_BLOCK_PARTS = 500


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The pieces of ``data`` between neighbouring ``offsets``, without a copy."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


@dataclass
class Tokenizers:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    bytes_a: pa.Array
    bytes_b: pa.Array
    #: Every id of A with "," and with "|" after it, then every id of B with "," and ";".
    written: pa.Array


def load_tokenizers(ranks: dict[bytes, int], model: bytes) -> Tokenizers:
    """Tokenizers from byte-pair ranks and a serialised SentencePiece model."""
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [b.id_to_piece(i) for i in range(len(b))]
    bytes_b = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    written = [f"{i}{end}" for size, ends in ((len(ranks), ",|"), (len(b), ",;")) for end in ends for i in range(size)]
    return Tokenizers(
        tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
        b,
        pa.array(sorted(ranks, key=ranks.get), pa.large_binary()),
        pa.array(bytes_b, pa.large_binary()),
        pa.array(written, pa.large_string()),
    )


@dataclass
class Aligned:
    """Some texts as rows of distinct parts, and what is known of each part."""

    codes: np.ndarray  # the parts of all texts, one after another
    first: np.ndarray  # text i has the parts codes[first[i]:first[i + 1]]
    valid: np.ndarray  # False for parts that a tokenizer doesn't give back unchanged
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray  # id of A * size of B + id of B, for each link of each part
    cuts: np.ndarray  # part i has the links pairs[cuts[i]:cuts[i + 1]]
    groups: pa.Array  # each part's groups, written out

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of a number that each part has."""
        return np.diff(np.append(0, np.cumsum(values[self.codes]))[self.first])


def _joined(values: pa.LargeBinaryArray) -> memoryview:
    """All ``values``, which hold no null and start at the front of their buffers, one after another."""
    return memoryview(values.buffers()[2] or b"").cast("B")[: pc.sum(pc.binary_length(values)).as_py() or 0]


def _encode(tokenizers: Tokenizers, data: np.ndarray, cuts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Ids of A and of B for each part, in lists of arrays, and whether they give the part back.

    Parts that end with a visible character are encoded many at once.
    """
    firm = _is_firm(data)[cuts[1:] - 1]
    alone = np.flatnonzero(~firm)
    edges = np.unique(np.concatenate([np.arange(0, len(cuts), _BLOCK_PARTS), alone, alone + 1, [len(cuts) - 1]]))
    ids_a, ids_b, valid = [], [], np.ones(len(cuts) - 1, bool)

    def add(begin: int, end: int, ids: list[int]) -> None:
        block = data[cuts[begin] : cuts[end]].tobytes()
        both = tokenizers.a.encode_to_numpy(block.decode(), disallowed_special=()).astype(np.int64), np.array(ids, np.int64)
        tables = tokenizers.bytes_a, tokenizers.bytes_b
        if all(_joined(table.take(pa.array(x))) == block for x, table in zip(both, tables)):
            ids_a.append(both[0])
            ids_b.append(both[1])
        elif end - begin > 1:
            for part in range(begin, end):
                add(part, part + 1, tokenizers.b.encode(data[cuts[part] + 1 : cuts[part + 1]].tobytes().decode()))
        else:
            valid[begin] = False

    # B puts a space before each text by itself.
    blocks = [data[cuts[i] + 1 : cuts[j]].tobytes().decode() for i, j in zip(edges[:-1], edges[1:])]
    for begin, end, ids in zip(edges[:-1].tolist(), edges[1:].tolist(), tokenizers.b.encode(blocks, num_threads=1)):
        add(begin, end, ids)
    return ids_a, ids_b, valid


def _is_firm(data: np.ndarray) -> np.ndarray:
    """Marks the last bytes of characters that are surely no white space (not all of them)."""
    firm = (data > 32) & (data < 127)
    firm[1:] |= (data[1:] > 127) & (data[:-1] == 0xC3)  # accented Latin letters
    return firm


def align(texts: pa.Array, tokenizers: Tokenizers) -> Aligned:
    """Align the tokens of texts that are neither null nor empty, each with a space put before it."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(empty, texts.cast(pa.large_string()), space))
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = (data[1:] == 32) & _is_firm(data)[:-1]
    border[offsets[1:] - 1] = False  # a space at the very end stays with the word before it
    border[offsets] = True
    borders = np.flatnonzero(border)
    parts = _strings(data, borders).dictionary_encode()
    data, cuts = text_bytes(parts.dictionary)
    ids_a, ids_b, valid = _encode(tokenizers, data, cuts)
    a, b = (np.concatenate([np.zeros(0, np.int64), *ids]) for ids in (ids_a, ids_b))
    n_ids = len(tokenizers.bytes_a), len(tokenizers.bytes_b)

    # Both rows of tokens cover the same bytes; each stretch between two neighbouring ends is a link.
    ends_a = np.cumsum(pc.binary_length(tokenizers.bytes_a).to_numpy()[a])
    ends_b = np.cumsum(pc.binary_length(tokenizers.bytes_b).to_numpy()[b])
    part_ends = np.append(0, np.cumsum(np.where(valid, np.diff(cuts), 0)))
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    shared = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)]

    # Groups in order, in each the ids of A before those of B.
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    last_a, last_b = shared[group_a] == ends_a, shared[group_b] == ends_b
    forms = np.concatenate([a + n_ids[0] * last_a, 2 * n_ids[0] + b + n_ids[1] * last_b])
    letters, letter_cuts = text_bytes(tokenizers.written.take(pa.array(forms[order])))
    cuts_a, cuts_b = (np.searchsorted(x, part_ends, "right") for x in (ends_a, ends_b))
    return Aligned(
        parts.indices.to_numpy(),
        np.searchsorted(borders, offsets),
        valid,
        np.diff(cuts_a),
        np.diff(cuts_b),
        np.diff(np.searchsorted(shared, part_ends, "right")),
        a[at_a] * n_ids[1] + b[at_b],
        np.searchsorted(ends, part_ends, "right"),
        _strings(letters, letter_cuts[cuts_a + cuts_b]),
    )


@dataclass
class PairIndex:
    """Numbers distinct keys from 0 on without gaps: a minimal perfect hash function.

    Each level marks the places that exactly one key falls on; the other keys go on to
    the next level. A key's number is how many marks stand before its own.
    """

    sizes: list[np.ndarray]  # for each part, the length of its levels
    marks: list[np.ndarray]
    before: list[np.ndarray]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def marks_for(cls, keys: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Length of the levels, and their marks, for distinct ``keys`` of one part."""
        sizes, marks = [], [np.zeros(0, bool)]
        while len(keys):
            sizes.append(2 * len(keys))
            places = cls.place(keys, len(sizes), sizes[-1])
            single = np.bincount(places, minlength=sizes[-1]) == 1
            marks.append(single)
            keys = keys[~single[places]]
        return sizes, np.concatenate(marks)

    @classmethod
    def load(cls, sizes: list[list[int]], marks: list[np.ndarray]) -> PairIndex:
        return cls([np.array(x, np.int64) for x in sizes], marks, [np.append(0, np.cumsum(x)) for x in marks])

    def find(self, keys: np.ndarray, part: int) -> np.ndarray:
        """Numbers of ``keys`` within their part; a key that wasn't there gets any number, or -1."""
        found, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes[part].tolist(), 1):
            places = start + self.place(keys[open_], level, size)
            hit = self.marks[part][places]
            found[open_[hit]] = self.before[part][places[hit]]
            open_, start = open_[~hit], start + size
        return found


def part_of(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(PARTS)).astype(np.int64)


@dataclass
class PairCounts:
    """In how many documents each pair of ids is linked."""

    index: PairIndex
    pairs: list[np.ndarray]
    counts: list[np.ndarray]
    best: np.ndarray  # the highest count of each id of A
    size_b: int

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of ``pairs``; 0 for those never counted."""
        out, parts = np.zeros(len(pairs), np.int64), part_of(pairs)
        order = np.argsort(parts, kind="stable")
        edges = np.searchsorted(parts[order], np.arange(PARTS + 1))
        for part, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
            if begin < end and len(self.pairs[part]):
                at = order[begin:end]
                number = self.index.find(pairs[at], part)
                known = (number >= 0) & (self.pairs[part][number] == pairs[at])
                out[at] = np.where(known, self.counts[part][number], 0)
        return out


def _merged(rows: DataFrame, tasks: int, merge: Callable[[pa.Table], dict], schema: str) -> DataFrame:
    """Merge the rows of each part, ``FAN_IN`` tasks at a time, until one row is left."""

    def step(group: pa.Table) -> pa.Table:
        head = {"part": group.column("part")[:1], "task": pc.divide(group.column("task")[:1], FAN_IN)}
        return pa.table(head | merge(group))

    while True:
        rows = rows.groupBy("part", F.floor(F.col("task") / FAN_IN)).applyInArrow(step, f"part long, task long, {schema}")
        if tasks <= FAN_IN:
            return rows
        tasks = -(-tasks // FAN_IN)


def _readable(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches, and which of their rows hold text."""
    for batch in chunks(batches):
        yield batch, pc.greater(pc.binary_length(batch.column("text")), 0).fill_null(False).to_numpy(False)


class TokenAligner:
    """Aligns documents' tokens under byte-pair ranks and a SentencePiece model."""

    def __init__(self, ranks_file: str, model_file: str) -> None:
        self.ranks = load_ranks(ranks_file)
        with open(model_file, "rb") as model:
            self.model = model.read()

    def count_pairs(self, documents: DataFrame) -> PairCounts:
        """Count for each pair of ids the documents in which it is linked.

        Null and empty texts have no tokens. Nor have texts that a tokenizer doesn't give
        back unchanged, such as those with the character that stands for a space in B.
        Repeated rows count each time.
        """
        spark = documents.sparkSession
        files = spark.sparkContext.broadcast((self.ranks, self.model))

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizers = load_tokenizers(*files.value)
            pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for batch, has_text in _readable(batches):
                if not has_text.any():
                    continue
                found = align(batch.column("text").filter(pa.array(has_text)), tokenizers)
                owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
                whole = found.sums(~found.valid) == 0
                # Each part of a document once, then each of its pairs once.
                parts = np.unique((owner * len(found.valid) + found.codes)[whole[owner]])
                owner, code = parts // len(found.valid), parts % len(found.valid)
                number = np.diff(found.cuts)[code]
                at = np.repeat(found.cuts[code] - np.append(0, np.cumsum(number)[:-1]), number) + np.arange(number.sum())
                names, numbers = np.unique(found.pairs, return_inverse=True)
                linked = np.unique(np.repeat(owner, number) * len(names) + numbers[at]) % max(len(names), 1)
                pairs, place = np.unique(np.concatenate([pairs, names]), return_inverse=True)
                seen = np.bincount(linked, minlength=len(names))
                counts = np.bincount(place, np.concatenate([counts, seen]), len(pairs)).astype(np.int64)
            pairs, counts = pairs[counts > 0], counts[counts > 0]
            order = np.argsort(part_of(pairs), kind="stable")
            edges = np.searchsorted(part_of(pairs)[order], np.arange(PARTS + 1))
            task = TaskContext.get().partitionId()
            made = pa.record_batch(
                {
                    "part": np.arange(PARTS),
                    "task": np.full(PARTS, task),
                    "pairs": pa.array(pack(pairs[order], edges), pa.binary()),
                    "counts": pa.array(pack(counts[order], edges), pa.binary()),
                }
            )
            yield made.filter(pa.array(np.diff(edges) > 0))

        counted = documents.select("text").mapInArrow(count, "part long, task long, pairs binary, counts binary")
        folder = f"{work_dir(spark)}/wayfare/token-pairs-{uuid.uuid4().hex}"
        counted.write.parquet(folder)
        counted = spark.read.schema(counted.schema).parquet(folder)
        tasks = (counted.agg(F.max("task")).first()[0] or 0) + 1

        def unite(group: pa.Table) -> dict:
            return {"pairs": pa.array([np.unique(unpack(group.column("pairs"), np.int64)).tobytes()], pa.binary())}

        def number(group: pa.Table) -> pa.Table:
            pairs = unpack(group.column("pairs"), np.int64)
            sizes, marks = PairIndex.marks_for(pairs)
            placed = np.zeros_like(pairs)
            placed[PairIndex.load([sizes], [marks]).find(pairs, 0)] = pairs
            return pa.table(
                {
                    "part": group.column("part"),
                    "sizes": pa.array([sizes], pa.list_(pa.int64())),
                    "marks": pa.array([np.packbits(marks).tobytes()], pa.binary()),
                    "pairs": pa.array([placed.tobytes()], pa.binary()),
                }
            )

        distinct = _merged(counted.drop("counts"), tasks, unite, "pairs binary")
        numbered = distinct.groupBy("part").applyInArrow(number, "part long, sizes array<long>, marks binary, pairs binary")
        sizes, marks, pairs = [[]] * PARTS, [np.zeros(0, bool)] * PARTS, [np.zeros(0, np.int64)] * PARTS
        for row in numbered.collect():  # PARTS rows at most; together they hold each distinct pair of ids once
            sizes[row["part"]] = row["sizes"]
            marks[row["part"]] = np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=sum(row["sizes"])).astype(bool)
            pairs[row["part"]] = np.frombuffer(row["pairs"], np.int64)
        index = PairIndex.load(sizes, marks)
        shared = spark.sparkContext.broadcast(index)

        def to_vector(group: pa.Table) -> pa.Table:
            part, found = group.column("part")[0].as_py(), unpack(group.column("pairs"), np.int64)
            vector = np.zeros(shared.value.before[part][-1], np.int64)
            np.add.at(vector, shared.value.find(found, part), unpack(group.column("counts"), np.int64))
            head = {"part": [part], "task": [group.column("task")[0].as_py() // FAN_IN]}
            return pa.table(head | {"vector": pa.array([vector.tobytes()], pa.binary())})

        def add(group: pa.Table) -> dict:
            rows = unpack(group.column("vector"), np.int64).reshape(group.num_rows, -1)
            return {"vector": pa.array([rows.sum(0).tobytes()], pa.binary())}

        vectors = counted.groupBy("part", F.floor(F.col("task") / FAN_IN)).applyInArrow(to_vector, "part long, task long, vector binary")
        counts = [np.zeros(0, np.int64)] * PARTS
        for row in _merged(vectors, -(-tasks // FAN_IN), add, "vector binary").collect():
            counts[row["part"]] = np.frombuffer(row["vector"], np.int64)
        size_b = len(sentencepiece.SentencePieceProcessor(model_proto=self.model))
        best = np.zeros(len(self.ranks), np.int64)
        for some, number_of in zip(pairs, counts):
            np.maximum.at(best, some // size_b, number_of)
        return PairCounts(index, pairs, counts, best, size_b)

    def with_groups(self, documents: DataFrame, counted: PairCounts) -> DataFrame:
        """Groups of tokens in each document, and how usual its links are.

        Returns doc_id; n_a and n_b, the tokens of each kind; n_groups and n_links; n_best,
        the links whose pair has the highest count of all pairs with its id of A;
        count_sum, the counts of all links together; and ``groups``, ids written as
        ``a1,a2|b1;a3|b2,b3``. Texts without tokens (see :meth:`count_pairs`) get zeros and
        an empty string. Other columns are left out, whatever their names.
        """
        spark = documents.sparkSession
        files, shared = (spark.sparkContext.broadcast(x) for x in ((self.ranks, self.model), counted))
        names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizers, known = load_tokenizers(*files.value), shared.value
            for batch, has_text in _readable(batches):
                sums = np.zeros((len(names), batch.num_rows), np.int64)
                groups = pa.nulls(batch.num_rows, pa.string()).fill_null("")
                if has_text.any():
                    found = align(batch.column("text").filter(pa.array(has_text)), tokenizers)
                    names_, numbers = np.unique(found.pairs, return_inverse=True)
                    counts = known.look_up(names_)
                    best = (counts > 0) & (counts == known.best[names_ // known.size_b])
                    of_part = [np.diff(np.append(0, np.cumsum(x[numbers]))[found.cuts]) for x in (best, counts)]
                    values = (found.n_a, found.n_b, found.n_groups, np.diff(found.cuts), *of_part)
                    whole = found.sums(~found.valid) == 0
                    sums[:, has_text] = [found.sums(x) * whole for x in values]
                    letters, cuts = text_bytes(found.groups.take(pa.array(found.codes)))
                    texts = pc.if_else(pa.array(whole), pc.ascii_rtrim(_strings(letters, cuts[found.first]), ";"), "")
                    groups = pc.replace_with_mask(groups, pa.array(has_text), texts.cast(pa.string()))
                yield pa.record_batch({"doc_id": batch.column("doc_id"), **dict(zip(names, sums)), "groups": groups})

        schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{x} long' for x in names)}, groups string"
        return documents.select("doc_id", "text").mapInArrow(measure, schema)

"""Packs documents' tokens into training sequences of one length with next to no padding.

Documents that fit into a sequence stay whole. They are dealt to windows by the differencing
method of Karmarkar and Karp: every document starts as a partial partition of its own, and
the two partitions with the largest imbalance are merged again and again, the fullest window
of one with the emptiest of the other. That leaves windows of nearly equal size. If one is
still too full, the documents are dealt to more windows.

Longer documents must be cut anyway. Their tokens first fill the gaps that are left, then
sequences of their own.

Documents are packed in groups that depend on their ids and texts alone, so that the result
doesn't change with the number of tasks.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.words import chunks

#: Documents packed together, on average; twice as many at most.
GROUP = 2048
#: Words whose ids a worker remembers.
KNOWN_WORDS = 500_000

#: A word with ASCII punctuation (no apostrophe) after a letter: no token holds both.
_PUNCTUATED = re.compile(r"(.*[A-Za-z])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    Only for tokenizers that drop white space, part letters from punctuation, and mark the
    last token of each run of letters with ``</w>``.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text like any other
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def _learn(self, words: list[str]) -> None:
        """Encode new ``words``.

        Those of letters alone are encoded many at once, as each ends with the first token
        that is marked so. Those with punctuation after a letter are put together from both
        parts, which are often known.
        """
        letters, others, joint = [], [], {}
        for word in words:
            if word.isalpha():
                letters.append(word)
            elif found := _PUNCTUATED.fullmatch(word):
                joint[word] = found.groups()
            else:
                others.append(word)
        for part in set().union(*joint.values()).difference(self.numbers, letters, others):
            (letters if part.isalpha() else others).append(part)
        blocks = [letters[i : i + 100] for i in range(0, len(letters), 100)]
        for block, found in zip(blocks, self.tokenizer.encode_batch_fast(list(map(" ".join, blocks)), add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.is_last[ids]) + 1
            if len(ends) == len(block):
                self._add(block, ids, ends)
            else:  # a letter whose small form is a letter and a mark
                others += block
        found = [x.ids for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self._add(others, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(x) for x in found]))
        both = [[self.ids[self.ends[n] : self.ends[n + 1]] for n in map(self.numbers.get, parts)] for parts in joint.values()]
        found = [first + second for first, second in both]
        self._add(list(joint), np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(x) for x in found]))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end`` after it, and how many each text has."""
        # The added last word of each text stands for its end.
        split = pc.ascii_split_whitespace(pc.binary_join_element_wise("", texts, "\n"))
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        self._learn([name for name in names if name not in self.numbers])
        number = np.fromiter((self.numbers[name] for name in names), np.int64, len(names))[words.indices.to_numpy()]
        known, cuts = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        sizes = cuts[number + 1] - cuts[number]
        before = np.append(0, np.cumsum(sizes))
        ids = known[np.repeat(cuts[number] - before[:-1], sizes) + np.arange(before[-1])]
        return np.insert(ids, before[ends], end), np.diff(before[np.append(0, ends)]) + 1


@cache
def load_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a worker runs."""
    return WordEncoder(definition)


def even_windows(sizes: np.ndarray, number: int) -> np.ndarray:
    """Deal items to ``number`` windows of nearly equal total size; returns each item's window."""
    # A partition holds the sizes of its windows that aren't empty, largest first, and a name for
    # each. Where two windows become one, the new name stands for both.
    heap = [(-size, i, np.array([size]), np.array([i])) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    names, merges = len(sizes), []
    while len(heap) > 1:
        _, _, a, names_a = heapq.heappop(heap)
        _, order, b, names_b = heapq.heappop(heap)
        free_a, free_b = number - len(a), number - len(b)
        joint = max(0, len(a) - free_b)
        kept_a, kept_b = len(a) - joint, len(b) - joint
        new = np.arange(names, names + joint)
        if joint:
            merges.append((new, names_a[kept_a:], names_b[kept_b:][::-1]))
            names += joint
        windows = np.concatenate([a[:kept_a], b[:kept_b], a[kept_a:] + b[kept_b:][::-1]])
        by_size = np.argsort(-windows, kind="stable")
        windows = windows[by_size]
        imbalance = windows[0] - (windows[-1] if len(windows) == number else 0)
        named = np.concatenate([names_a[:kept_a], names_b[:kept_b], new])[by_size]
        heapq.heappush(heap, (-int(imbalance), order, windows, named))
    window = np.zeros(names, np.int64)
    for _, _, _, named in heap:
        window[named] = np.arange(len(named))
    for new, first, second in reversed(merges):
        window[first] = window[second] = window[new]
    return window[: len(sizes)]


def pack_documents(sizes: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Cut documents of ``sizes`` tokens into pieces, and place these in windows of ``length``.

    Returns for each piece its document, its start there, its length, window and offset in
    the window; pieces are in the order of the documents' tokens.
    """
    fits = np.flatnonzero(sizes <= length)
    small = sizes[fits]
    number, window, filled = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(fits):
        number = -(-int(small.sum()) // length)
        while True:
            window = even_windows(small, number)
            filled = np.bincount(window, small, number).astype(np.int64)
            fullest = int(filled.max())
            if fullest <= length:
                break
            number = -(-number * fullest // length)
    order = np.argsort(window, kind="stable")
    offset = np.zeros(len(fits), np.int64)
    offset[order] = np.cumsum(small[order]) - small[order] - (np.cumsum(filled) - filled)[window[order]]

    # One row of tokens and one of free places, cut wherever either a document or a place ends.
    long = np.flatnonzero(sizes > length)
    text_ends = np.cumsum(sizes[long])
    total = int(text_ends[-1]) if len(long) else 0
    gaps = np.argsort(filled, kind="stable")
    gaps = gaps[filled[gaps] < length]
    added = max(0, -(-(total - int((length - filled[gaps]).sum())) // length))
    places = np.concatenate([gaps, number + np.arange(added)])
    taken = np.concatenate([filled[gaps], np.zeros(added, np.int64)])
    place_ends = np.cumsum(length - taken)
    ends = np.union1d(text_ends, place_ends[place_ends < total])
    starts = np.append(0, ends)[:-1]
    text, place = np.searchsorted(text_ends, ends), np.searchsorted(place_ends, ends)
    pieces = {
        "document": np.concatenate([fits, long[text]]),
        "start": np.concatenate([np.zeros(len(fits), np.int64), starts - (text_ends - sizes[long])[text]]),
        "length": np.concatenate([small, ends - starts]),
        "window": np.concatenate([window, places[place]]),
        "offset": np.concatenate([offset, length - (place_ends[place] - starts)]),
    }
    order = np.lexsort((pieces["start"], pieces["document"]))
    return {name: values[order] for name, values in pieces.items()}


def pack_sequences(documents: DataFrame, tokenizer_file: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Place all documents' tokens in sequences of at most ``length`` tokens.

    Returns a row for each piece of a document: doc_id; ``start``, the document's tokens
    before it; ``length``; ``token_ids``, as little-endian 32-bit numbers; ``doc_tokens``,
    the tokens of the whole document; ``sequence_id``; and ``offset``, the tokens before it
    in that sequence. The token ``end`` closes each document; null and empty texts have no
    other. Repeated rows are packed one by one. Other columns are left out, whatever their
    names. ``tokenizer_file`` defines a tokenizer as
    :class:`WordEncoder` needs it.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as definition:
        shared = spark.sparkContext.broadcast(definition.read())
    groups = max(1, -(-documents.count() // GROUP))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(shared.value)
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        group, sequences = -1, 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            if not waiting:
                return
            doc_ids, ids, sizes = zip(*waiting)
            sizes = np.concatenate(sizes)
            pieces = pack_documents(sizes, length)
            cuts = np.append(0, np.cumsum(pieces["length"]))
            tokens = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(np.concatenate(ids).astype("<u4"))]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(doc_ids).take(pa.array(pieces["document"])),
                    "start": pieces["start"],
                    "length": pieces["length"],
                    "token_ids": tokens.cast(pa.binary()),
                    "doc_tokens": sizes[pieces["document"]],
                    "sequence_id": (group << 32) + sequences + pieces["window"],
                    "offset": pieces["offset"],
                }
            )
            sequences += int(pieces["window"].max()) + 1
            waiting.clear()

        for batch in chunks(batches):
            ids, sizes = encoder.encode(batch.column("text"), end)
            of_row, before = batch.column("group").to_numpy(), np.append(0, np.cumsum(sizes))
            edges = np.append(np.flatnonzero(np.diff(of_row, prepend=-1)), len(of_row))
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
                # A group grows beyond its size only by rows that are all the same.
                if of_row[first] != group or sum(len(x) for _, _, x in waiting) >= 2 * GROUP:
                    yield from placed()
                if of_row[first] != group:
                    group, sequences = int(of_row[first]), 0
                waiting.append((batch.column("doc_id")[first:last], ids[before[first] : before[last]], sizes[first:last]))
        yield from placed()

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    grouped = texts.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    ordered = grouped.repartition("group").sortWithinPartitions("group", "doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )

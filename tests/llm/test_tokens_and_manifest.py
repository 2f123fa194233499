"""Hash trees, packed sequences and aligned tokens against plain versions of each."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm import manifest, packing, queries, token_alignment

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size string, item string, leaf string"
FOLDER = os.environ["TOKENIZER_DIR"]


def rows() -> list[tuple]:
    """Made-up documents: odd white space, other scripts, nulls, ties, repeated rows, one long text."""
    texts = [
        "A plain text, with Words.", "", None, " ", "  two  spaces ", "a\n b\n\n  c\t", "word\n", "it's 's 42 times", "¿Qué pasa? é à",
        "a▁b", "中文 字符 text", "<0x41> <s> <|endoftext|>", "x" * 5000, "long text again " * 1500,
    ]
    made = [(i, f"source {i % 3}" if i % 4 else None, "en" if i % 5 else None, i if i % 7 else None, t) for i, t in enumerate(texts)]
    made += [(100 + i, "large", "en", i, f"Document number {i} says {'so ' * (i % 50)}") for i in range(700)]
    made += [(5000 + i, "seventeen", "en", i, f"Text {i}") for i in range(17)] + [(6000, "alone", None, None, "One")]
    return made + [made[0], made[0]]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A folder with the documents, which also have columns named like those that operators add."""
    folder = str(tmp_path_factory.mktemp("documents"))
    frame = spark.createDataFrame([(*row, "x", "y", "z") for row in rows()], SCHEMA)
    frame.repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root over ``nodes``, and the siblings left and right of each node's path."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for start in starts:
            run = nodes[start : start + 16]
            for j in range(len(run)):
                for leaf in under[start + j]:
                    proofs[leaf].append((run[:j], run[j + 1 :]))
        under = [sum(under[s : s + 16], []) for s in starts]
        nodes = [sha(*nodes[s : s + 16]) for s in starts]
    return nodes[0], proofs


def test_hash_tree_equals_plain_version(spark, source, nothing):
    trees = defaultdict(list)
    for row in sorted(rows()):
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    climbed = {name: climb([sha(*map(written, row)) for row in trees[name]]) for name in names}
    root, above = climb([climbed[name][0] for name in names])
    want = []
    for name, upper in zip(names, above):
        subroot, proofs = climbed[name]
        for row, proof in zip(trees[name], proofs):
            text, proof = row[4], proof + upper
            if text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = sha(*map(written, (*row[:4], text)))
            for left, right in proof:
                folded = sha(*left, folded, *right)
            beside = sha(*(node for left, right in proof for node in left + right))
            want.append((row[0], sha(*map(written, row)), subroot, root, beside, folded, folded == root))
    got = [tuple(row) for row in queries.hash_tree(spark, source).collect()]
    assert sorted(got) == sorted(want)
    assert {row[-1] for row in got} == {True, False}
    assert queries.hash_tree(spark, nothing).count() == 0


def test_hash_tree_does_not_depend_on_partitions(spark, source):
    leaves = spark.read.parquet(f"{source}/documents.parquet").withColumn("leaf", manifest.leaf_digest(F.col("text")))
    roots = {manifest.build_manifest(leaves.repartition(n), "source", "doc_id").first()["root"] for n in (1, 7)}
    assert len(roots) == 1


def test_packed_sequences_hold_every_token_once(spark, source, nothing):
    file = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    documents = spark.read.parquet(f"{source}/documents.parquet")
    packed = packing.pack_sequences(documents, file).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for row in packed:
        assert len(row["token_ids"]) == 4 * row["length"] > 0
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        texts[row["doc_id"]].append((row["start"], row["token_ids"], row["doc_tokens"]))
    for pieces in sequences.values():
        ends = np.cumsum([size for _, size in sorted(pieces)])
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(pieces)] and ends[-1] <= 2048
    for doc_id, *_, text in rows():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        copies = 3 if doc_id == 0 else 1
        assert len(texts[doc_id]) >= copies and {tokens for *_, tokens in texts[doc_id]} == {len(ids)}
        found = b"".join(piece for _, piece, _ in sorted(texts[doc_id]))
        assert found == ids.tobytes() * copies
    tokens = sum(row["length"] for row in packed)
    assert tokens > 0.9 * 2048 * (len(sequences) - 1)
    sums = queries.packed_sequences(spark, source).select("doc_id", "start", "ids_crc32").collect()
    assert Counter(map(tuple, sums)) == Counter((r["doc_id"], r["start"], zlib.crc32(r["token_ids"])) for r in packed)
    assert queries.packed_sequences(spark, nothing).count() == 0


def test_packing_does_not_depend_on_partitions(spark, source):
    documents = spark.read.parquet(f"{source}/documents.parquet")
    packed = [packing.pack_sequences(documents.repartition(n), f"{FOLDER}/word_bpe_49k.json").collect() for n in (1, 6)]
    assert sorted(packed[0]) == sorted(packed[1])


def test_words_have_the_ids_that_whole_texts_give_them():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as definition:
        encoder = packing.WordEncoder(definition.read())
    texts = ["It's (the end.) a.b, X-y: «bon» ﬁn… ñ! ª½ ǅ² don't! x_y_ 42, a1.", "İstanbul İ, plain words", "", "the end again\x0b\ta.b,", "e\u0301te\u0301"]
    for _ in range(2):  # the second time from memory
        ids, sizes = encoder.encode(pa.array(texts), end=1)
        found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [x.ids + [1] for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_windows_are_even():
    sizes = np.random.default_rng(1).integers(1, 2000, 1500)
    for number in (1, 7, 100, 400):
        filled = np.bincount(packing.even_windows(sizes, number), sizes, number)
        assert len(filled) == number and filled.max() - filled.min() <= 0.05 * filled.mean()
    for number in (1500, 1600):
        assert len(set(packing.even_windows(sizes, number))) == 1500


def plain_groups(text: str | None, tokenizers) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between shared token ends, by walking along both rows of tokens."""
    if not text:
        return []
    a, b, bytes_a, bytes_b = tokenizers
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [bytes_a[i] for i in ids[0]], [bytes_b[i] for i in ids[1]]
    if any(b"".join(x) != (" " + text).encode() for x in parts):
        return []
    groups, i, j = [], 0, 0
    while i < len(ids[0]):
        first, ends = (i, j), [len(parts[0][i]), len(parts[1][j])]
        i, j = i + 1, j + 1
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                ends[0] += len(parts[0][i])
                i += 1
            else:
                ends[1] += len(parts[1][j])
                j += 1
        groups.append((ids[0][first[0] : i], ids[1][first[1] : j]))
    return groups


def links_of(group, bytes_a, bytes_b) -> list[tuple[int, int]]:
    def ranges(ids, table):
        ends = np.cumsum([len(table[i]) for i in ids])
        return [(i, end - len(table[i]), end) for i, end in zip(ids, ends)]

    return [(x, y) for x, s, e in ranges(group[0], bytes_a) for y, t, f in ranges(group[1], bytes_b) if s < f and t < e]


def test_aligned_tokens_equal_plain_version(spark, source, nothing):
    aligner = token_alignment.TokenAligner(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    loaded = token_alignment.load_tokenizers(aligner.ranks, aligner.model)
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    tables = loaded.bytes_a.to_pylist(), loaded.bytes_b.to_pylist()
    documents = [(row[0], plain_groups(row[4], (a, b, *tables))) for row in rows()]
    links = [[pair for group in groups for pair in links_of(group, *tables)] for _, groups in documents]
    counts = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), count in counts.items():
        best[x] = max(best[x], count)
    want = []
    for (doc_id, groups), found in zip(documents, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want.append(
            (
                doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(found),
                sum(counts[pair] == best[pair[0]] for pair in found), sum(counts[pair] for pair in found), sha(text) if text else "",
            )
        )
    assert sum(not row[-1] for row in want) == 3  # null, empty, and with a character that B can't give back
    assert sorted(map(tuple, queries.aligned_tokens(spark, source).collect())) == sorted(want)
    assert queries.aligned_tokens(spark, nothing).count() == 0


def test_pairs_never_counted_have_no_count():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 30, 5000))
    sizes, marks = token_alignment.PairIndex.marks_for(keys)
    numbers = token_alignment.PairIndex.load([sizes], [marks]).find(keys, 0)
    assert sorted(numbers) == list(range(len(keys)))

"""Results of the ready-made corpus runs against plain Python over the same documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from wayfare.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_dir(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, source_dir):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{source_dir}/documents.parquet").collect()]


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def luhn(digits):
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, sound) in checks.items() for m in re.finditer(pattern, text) if sound(m)]


def secrets(text):
    named = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    checks = {
        "assign": (named, lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, sound)) in enumerate(checks.items()) for m in re.finditer(p, text) if sound(m)]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


@pytest.mark.parametrize("run, find", [(queries.personal_data_spans, personal), (queries.secret_spans, secrets)], ids=["personal", "secrets"])
def test_spans_and_their_digest(spark, source_dir, documents, run, find):
    rows = run(spark, source_dir).collect()
    kinds = [c[2:] for c in rows[0].asDict() if c.startswith("n_")]
    want = []
    for doc_id, text in documents:
        spans = find(text)
        want.append((doc_id, *(sum(k == kind for k, _, _ in spans) for kind in kinds), digest(spans)))
    assert Counter(tuple(r)[: len(kinds) + 2] for r in rows) == Counter(want)
    texts = Counter(i for i, _ in documents)
    for r in rows:  # added spans leave the strict ones in place
        strict = {f"{k}:{a}:{b}" for i, t in documents if i == r["doc_id"] and texts[i] == 1 for k, a, b in find(t)}
        assert strict <= set(r["spans"].split(","))


def measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[s : s + 8]) for s in range(len(words) - 7))
    inside = {p for s in range(len(words) - 7) if windows[tuple(words[s : s + 8])] > 1 for p in range(s, s + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_and_fixed_limits(spark, source_dir, documents):
    rows = queries.texts_passing_rules(spark, source_dir).collect()
    want = []
    for doc_id, text in documents:
        found = measures(text)
        want.append((doc_id, *found, found[0] < 20 or 100 * found[4] > 30 * found[0]))
    assert Counter(tuple(r)[:7] for r in rows) == Counter(want)
    assert not any(r["kept"] for r in rows if r["base_failed"]) and all(r["kept"] is not None for r in rows)


def test_quality_folds_and_predictions(spark, source_dir, documents):
    rows = queries.text_quality(spark, source_dir).collect()
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2
    assert Counter((r["doc_id"], r["held_out"]) for r in rows) == Counter((i, held_out(i)) for i, _ in documents)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)

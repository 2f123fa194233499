"""Quality scores from compressed sizes under a good and a bad dictionary.

A text that resembles well-made text compresses better with a zstandard
dictionary built from such text than with one built from poor text. The
difference of the two compressed sizes, divided by the text's size, and the
compressed share of the text itself are turned into a probability by a logistic
curve fitted on labelled texts that took no part in building the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled texts of each class that a model is fitted on, at most.
SAMPLE_ROWS = 3000
#: Once so many bytes of labelled texts are taken, no more are. Texts take part whole.
SAMPLE_BYTES = 64 << 20
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Added to a text's size, so that a few bytes more or less don't decide short texts.
SMOOTHING_BYTES = 20


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the size features."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few texts to train on: the texts themselves serve
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    sizes = np.empty((len(texts), 3))
    for k, content in enumerate((good, bad)):
        dictionary = zstandard.ZstdCompressionDict(content)
        if content:
            dictionary.precompute_compress(level=LEVEL)
        packer = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
        )
        sizes[:, k] = [len(packer.compress(x)) for x in texts]
    sizes[:, 2] = [len(x) + SMOOTHING_BYTES for x in texts]
    return np.c_[np.ones(len(texts)), (sizes[:, 1] - sizes[:, 0]) / sizes[:, 2], sizes[:, 0] / sizes[:, 2]]


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge-regularised logistic regression by Newton steps."""
    scale = np.maximum(features.std(axis=0), 1e-6)
    scale[0] = 1
    x, weights = features / scale, np.zeros(features.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return tuple((weights / scale).tolist())


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on ``documents`` (doc_id, text) marked by ``labels`` (doc_id, quality 0 or 1).

    Of each class ``SAMPLE_ROWS`` labels are taken, in the order of a hash of
    doc_id, as long as they hold less than ``SAMPLE_BYTES`` together. Null labels,
    ids and texts are ignored. With no labelled text every score becomes 0.5.
    """
    chosen = [
        labels.where((F.col("quality") == q) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_ROWS)
        for q in (0, 1)
    ]
    texts = documents.select("doc_id", "text").where("text is not null")
    chosen = chosen[0].union(chosen[1])
    sizes = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.sum(F.octet_length("text")).alias("bytes"))
    # Twice SAMPLE_ROWS rows at most.
    before = F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "quality")) - F.col("bytes")
    chosen = sizes.withColumn("before", before).where(F.col("before") < SAMPLE_BYTES).select("doc_id", "quality")
    rows = (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", "text")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending"), ("quality", "ascending")])
    )
    quality = rows.column("quality").to_numpy()
    texts = [x.encode() for x in rows.column("text").to_pylist()]
    # Copies of a text stand on one side: halves are told by the text's own size.
    build = np.array([len(x) % 2 == 0 for x in texts], bool)
    if not texts:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    rest = ~build
    if build.all() or rest.all():
        build[:] = rest[:] = True
    good, bad = (_dictionary([t for t, b, y in zip(texts, build, quality) if b and y == q]) for q in (1, 0))
    features = _features([t for t, r in zip(texts, rest) if r], good, bad)
    return QualityModel(good, bad, _logistic(features, quality[rest]))


def with_quality_score(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """Add ``column``: the probability, 0 to 1, that the text is of good quality.

    Every row is kept and every text is compressed whole. Null counts as the
    empty text, which has a score too. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        x = _features([(t or "").encode() for t in texts.to_pylist()], m.good, m.bad)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(m.weights), -30, 30))))

    return documents.withColumn(column, score("text"))

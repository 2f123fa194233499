"""Turns raw documents into token sequences for training a language model.

Each stage takes the documents that the one before has left, and writes them as
Parquet for the next: poor texts go, one of each group of near copies stays, texts
with benchmark items go, secrets are masked, and the rest is cut into pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import decontamination, jaccard_join, piece_sampling, quality_classifier, secret_scan
from wayfare.llm.key_filter import without_ids
from wayfare.llm.queries import GOOD_QUALITY
from wayfare.sources.tables import read_table
from wayfare.workspace import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality classifier takes for poor."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.with_quality_score(docs, model)
    return scored.where(F.col("quality_score") >= GOOD_QUALITY).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of linked documents, keep the one with the smallest doc_id."""
    linked = jaccard_join.link_near_duplicates(docs)
    return without_ids(docs, linked.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    marked = decontamination.with_benchmark_share(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where("benchmark_share = 0").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    masked = secret_scan.with_secrets_masked(docs, secret_scan.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut texts into sampled pieces, and tell whether these give the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_sampling.encode(docs.select("doc_id", "text"), model_file, row_key=F.col("doc_id"))
    return encoded.select("doc_id", "piece_ids", "lossless")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``; return what the last one made."""
    folder = f"{work_dir(spark)}/wayfare/pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, sf_dir)
        made.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{number}")
    return docs

"""Ready-made runs of the corpus operators over the tables of one folder.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, and applies an operator to the whole table.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import (
    class_model,
    decontamination,
    jaccard_join,
    manifest,
    packing,
    personal_data,
    piece_sampling,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_alignment,
    training_order,
)
from wayfare.llm.expressions import written
from wayfare.sources.tables import read_table
from wayfare.workspace import work_dir

#: Texts with a lower quality score are taken for poor.
GOOD_QUALITY = 0.7


def _share(parts: int) -> Column:
    """A fixed part, 0 to ``parts`` - 1, for each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of each document before and after repeated 20-word windows go, and a digest of what is left."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, source_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _digest(spans: Column) -> Column:
    return F.sha2(written(spans), 256)


def texts_passing_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of each document, and whether it passes the fixed limits and the safe rules of its language."""
    work_dir(spark)
    documents, labels = (read_table(spark, source_dir, x) for x in ("documents", "labels"))
    # The measures without the texts are small, and serve both the choice of cutoffs and their use.
    measured = quality_rules.with_measures(documents.select("doc_id", "lang", "text")).drop("text").checkpoint()
    passes = quality_rules.passes(quality_rules.choose_cutoffs(measured, labels))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & passes).alias("kept"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of each document under a model that never saw a tenth of them."""
    return class_model.score_texts(read_table(spark, source_dir, "documents"), held_out=_share(10) == 0)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the strict finds, and all spans."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(documents, personal_data.train(documents))
    strict, every = F.col("strict_spans"), F.concat("strict_spans", "scored_spans")
    by_kind = [_of(every, kind) for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *(_count(strict, kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        _digest(strict).alias("base_sha256"),
        written(F.concat(*map(F.array_sort, by_kind))).alias("spans"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts and digest of the finds by format, and all spans."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.with_secret_spans(documents, secret_scan.train(documents))
    return found.select(
        "doc_id",
        *(_count(F.col("format_spans"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        _digest(F.col("format_spans")).alias("base_sha256"),
        written(F.array_sort(F.concat("format_spans", "random_spans"))).alias("spans"),
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(_of(spans, kind)).cast("long")


def _of(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not, and where it stands."""
    documents, benchmark = (read_table(spark, source_dir, x) for x in ("documents", "benchmark"))
    return decontamination.find_benchmark_passages(documents, benchmark)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    return jaccard_join.link_near_duplicates(read_table(spark, source_dir, "documents"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document, from a model that never saw a quarter of the labels."""
    documents, labels = (read_table(spark, source_dir, x) for x in ("documents", "labels"))
    held_out = F.coalesce(_share(4) == 2, F.lit(False))
    model = quality_classifier.train(documents, labels.where(~held_out))
    scored = quality_classifier.with_quality_score(documents.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def training_shards(spark: SparkSession, source_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of all documents in training order, in shards of fixed stride."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return training_order.write_training_order(read_table(spark, source_dir, "documents"), ranks_file, key=1)


def sampled_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of each document, and whether it gives the text back."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = piece_sampling.encode(documents, model_file, row_key=F.col("doc_id"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "lossless")


def aligned_tokens(
    spark: SparkSession, source_dir: str, ranks_file: str | None = None, model_file: str | None = None
) -> DataFrame:
    """How the tokens of two vocabularies match in each document, with a digest of their groups."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    aligner = token_alignment.TokenAligner(ranks_file, model_file)
    found = aligner.with_groups(documents, aligner.count_pairs(documents))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(*found.columns[:-1], digest.alias("groups_sha256"))


def hash_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in the table's hash tree, and whether an altered text would be noticed.

    For a fifth of the documents the check is made with capital letters turned small.
    """
    documents = read_table(spark, source_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select(
        "doc_id",
        "source",
        manifest.leaf_digest(*fields).alias("leaf"),
        F.when(_share(5) == 0, manifest.leaf_digest(*fields[:-1], small)).alias("altered_leaf"),
    )
    proven = manifest.build_manifest(leaves, tree="source", order="doc_id")
    checked = proven.withColumn(
        "folded_root", manifest.proof_root(F.coalesce("row.altered_leaf", "row.leaf"), F.col("proof"))
    )
    return checked.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_sequences(read_table(spark, source_dir, "documents"), tokenizer_file)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")

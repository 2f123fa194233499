"""Running cleaned word counts over book lines arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wayfare.plans.word_counts import tokens
from wayfare.sources.tables import BOOK_LINES_SCHEMA
from wayfare.streaming.sinks import file_stream, read_latest, table_stream_source, update_log
from wayfare.workspace import run_path


def running_word_counts(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    file_glob: str | None = None,
    stage: str = "clean",
    every: str | None = None,
) -> StreamingQuery | None:
    """Count ``stage`` tokens of line files arriving in ``landing`` into an update log.

    Read the current counts with :func:`wayfare.streaming.sinks.read_latest`.
    """
    lines = file_stream(spark, landing, BOOK_LINES_SCHEMA, file_glob)
    counts = tokens(lines, stage).groupBy("word").count()
    return update_log(counts, log, checkpoint, every=every)


def stream_word_counts(spark: SparkSession, source_dir: str, progress: str | None = None) -> DataFrame:
    """Cleaned word counts after streaming the whole book_lines table.

    With a ``progress`` folder, a later call adds the lines that arrived since.
    """
    run = progress or run_path(spark, "word_counts")
    landing, glob = table_stream_source(spark, source_dir, "book_lines")
    running_word_counts(spark, landing, f"{run}/log", f"{run}/checkpoint", file_glob=glob)
    schema = StructType([StructField("word", StringType()), StructField("count", LongType(), False)])
    return read_latest(spark, f"{run}/log", ["word"], ["count"], schema).orderBy(F.desc("count"), F.asc("word"))

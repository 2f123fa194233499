"""Stream plumbing: file sources, run-to-completion, exactly-once sinks.

Running aggregates are written with :func:`update_log`: every micro-batch
emits only the groups it changed (``update`` output mode) and writes them as
a new attempt folder of its ``batch_id=N`` (:mod:`wayfare.storage`). A
replay of a batch after a failure writes another attempt, and readers take
exactly one committed attempt per batch, so the log never counts a batch
twice; the checkpointed state store guarantees each input row is counted in
exactly one batch. :func:`read_latest` reads the current value of every
group (its row from the newest batch). Unlike complete-mode output, a batch
writes only what changed, so the cost per batch does not grow with the
number of groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wayfare.sources.tables import table_location
from wayfare.storage import BATCH, is_directory, read_batches, write_batch_attempt

BATCH_COLUMN = BATCH


def file_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int = 16,
    with_position: bool = False,
) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.parquet(landing)
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("__source_file"),
            F.col("_metadata.row_index").alias("__source_row"),
        )
    return df


def table_stream_source(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` of ``source_dir`` from: (folder, file glob).

    A table stored as a folder of files streams from that folder; a table
    stored as one ``<name>.parquet`` file streams from ``source_dir`` with a
    glob that matches only that file.
    """
    location = table_location(source_dir, name)
    if is_directory(spark, location):
        return location, None
    return source_dir, f"{name}.parquet"


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; progress is checkpointed."""
    start(writer, checkpoint, name, None)


def start(
    writer: DataStreamWriter, checkpoint: str, name: str | None = None, every: str | None = None
) -> StreamingQuery | None:
    """Start a checkpointed stream.

    With ``every`` (e.g. ``"1 minute"``) the query keeps running on that
    processing-time trigger and is returned; without it, everything
    available now is processed and the call returns when done.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or query.id} failed: {error}")
    return None


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch as a new attempt under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_attempt(batch, path, batch_id)

    return write


def update_log(
    aggregated: DataFrame, path: str, checkpoint: str, name: str | None = None, every: str | None = None
) -> StreamingQuery | None:
    """Run a streaming aggregate into an update log at ``path`` (see :func:`start`)."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(batch_writer(path))
    return start(writer, checkpoint, name, every)


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Current value of every group in an update log (null keys included).

    ``schema`` is that of the logged rows; with it an empty log reads as an
    empty result.
    """
    log = read_batches(spark, path, schema)
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v")
    agg = log.groupBy(*keys).agg(newest) if keys else log.agg(newest)
    return agg.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])

"""Publishing tables without deleting anything.

A job never overwrites or removes an existing folder. Each run writes a new
version folder below the table's root, ``<root>/version=<stamp>``; Spark's
committer marks a finished write with a ``_SUCCESS`` file, and readers take
the newest committed version. A rerun therefore replaces what readers see
without touching earlier output, and a run that died half-way is ignored.
Old versions stay until whoever owns the storage expires them.

Streaming sinks use the same idea per micro-batch: every attempt at batch N
writes ``<root>/batch_id=N/attempt=<stamp>``, and readers take the first
committed attempt of each batch, so a batch replayed after a failure is
never counted twice.

Listing version and attempt folders is metadata work on the driver, like
Spark's own file listing; no table rows pass through it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

VERSION = "version"
ATTEMPT = "attempt"
BATCH = "batch_id"
_COMMITTED = "_SUCCESS"


def stamp() -> str:
    """A sortable, unique folder label."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(jpath)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished."""
    fs, jpath = _fs(spark, f"{folder.rstrip('/')}/{_COMMITTED}")
    return bool(fs.exists(jpath))


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its folder."""
    folder = f"{root.rstrip('/')}/{VERSION}={stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def publish_and_read(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a new version and return that version read back.

    The read uses the written schema (partition columns last, as Spark
    stores them), so an empty table reads back as an empty DataFrame.
    """
    folder = publish(df, root, partition_by)
    parts = list(partition_by or [])
    schema = StructType(
        [f for f in df.schema.fields if f.name not in parts] + [df.schema[name] for name in parts]
    )
    return df.sparkSession.read.schema(schema).parquet(folder)


def latest_version(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version of the table at ``root``."""
    root = root.rstrip("/")
    for name in reversed(_children(spark, root, f"{VERSION}=")):
        if committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    raise FileNotFoundError(f"no committed version of the table at {root}")


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    return spark.read.parquet(latest_version(spark, root))


def write_batch_attempt(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch as a new attempt folder (never overwriting)."""
    batch.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={stamp()}")


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """All micro-batches at ``root``, one committed attempt each, with ``batch_id``.

    With ``schema`` (the batches' own columns) batches without rows read
    back too, and a log with no batch at all reads as an empty table.
    """
    root = root.rstrip("/")
    paths = []
    for batch in _children(spark, root, f"{BATCH}="):
        for attempt in _children(spark, f"{root}/{batch}", f"{ATTEMPT}="):
            if committed(spark, f"{root}/{batch}/{attempt}"):
                paths.append(f"{root}/{batch}/{attempt}")
                break
    if schema is not None:
        full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
        if not paths:
            return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full.fields])
        return spark.read.schema(StructType(list(full.fields) + [StructField(ATTEMPT, StringType())])).option(
            "basePath", root
        ).parquet(*paths).drop(ATTEMPT)
    if not paths:
        raise FileNotFoundError(f"no committed batch at {root}")
    return spark.read.option("basePath", root).parquet(*paths).drop(ATTEMPT)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())

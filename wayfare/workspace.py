"""Where jobs keep their checkpoints and written tables.

Every job that writes (published tables, stream checkpoints, lineage cuts)
writes below the folder named by the session setting ``spark.checkpoint.dir``,
which on a cluster points at shared storage. When the setting is missing and
Spark runs in local mode, a temporary folder is made once per application
(a laptop or a test run works without configuration); on a cluster the
library refuses to fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_FOLDERS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, preparing it for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        folder = configured.rstrip("/")
    elif sc.applicationId in _LOCAL_FOLDERS:
        folder = _LOCAL_FOLDERS[sc.applicationId]
    elif sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="wayfare-")
        _LOCAL_FOLDERS[sc.applicationId] = folder
    else:
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage "
            "so checkpoints and written tables survive executor loss"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder}/rdd")
    return folder


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named output table; each run adds a version."""
    return f"{work_dir(spark)}/wayfare/tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (stream checkpoints, sinks)."""
    return f"{work_dir(spark)}/wayfare/runs/{name}-{uuid.uuid4().hex[:12]}"

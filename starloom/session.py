"""Session helpers: the shared work area for checkpoints and work tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to materialise intermediate tables, or that write outputs
    whose location the caller did not choose, put them under this folder.  It
    must be on storage every executor can reach, so on a cluster it is never
    guessed: the session has to name it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "and work tables (for example with SparkContext.setCheckpointDir)"
            )
        # A single-machine session has no cluster storage to name, so a
        # private temporary folder serves, and is recorded for later calls.
        path = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared work area (not yet created)."""
    return f"{shared_dir(spark)}/starloom-{purpose}-{uuid.uuid4().hex[:12]}"


def load_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """What ``reader`` finds under ``path``, or None if nothing has been written there yet.

    Any other failure, such as storage that does not answer, is an error: taken
    for an empty folder, it would make a job start over.
    """
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

"""Session helpers: the shared working folder for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.conf.get(_CHECKPOINT_KEY, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used for checkpoints and intermediate tables.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used as is.
    Only a local-mode session without that setting gets a fresh temporary folder,
    because a machine-local folder would not be visible to other executors.
    A Spark Connect session has no context here; its server's setting is used.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        value = spark.conf.get(_CHECKPOINT_KEY, None)
        if not value:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return value
    value = _configured_checkpoint_dir(spark)
    if value is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="tagset-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared working folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tagset-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` written to the working folder, which is chosen first if none is set."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()

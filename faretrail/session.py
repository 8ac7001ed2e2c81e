"""Where jobs keep intermediate tables, stream checkpoints and stored outputs.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; every
executor and a restarted driver can reach it. Only a local-mode session without that
setting (a test or a laptop run) gets a private folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset and the session
    runs in local mode, creates a temporary folder and registers it as the session's
    checkpoint folder; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="faretrail-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder below the shared work folder and read back.

    Later steps start from the files, also after an executor is lost.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

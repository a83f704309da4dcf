"""Session helpers: where the jobs keep their layers and checkpoints.

Jobs write their layers under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``, or the folder given to
``SparkContext.setCheckpointDir``). Only a local session that names none gets a
temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh folder of its own, since there every
    task runs on this machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every "
                "executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable when only the conf is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# Layout version of the stored state (stores, progress logs, stream
# checkpoints); a new layout gets new folders instead of reading old ones.
STATE_LAYOUT = "5"


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder of one job's layers for one input folder.

    Different input folders get different job folders, so jobs over two
    datasets in one session never replace each other's outputs; a rerun
    with the same folder resumes from (or replaces) what the last run left.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tickwise/state-v{STATE_LAYOUT}/{tag}/{job}"

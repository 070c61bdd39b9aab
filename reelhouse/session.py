"""Where jobs keep what they write.

Jobs that publish tables, checkpoint lineage or keep streaming progress write
under the shared folder the session names in ``spark.checkpoint.dir``.  The
library never invents a machine-local folder: callers (tests, local runs)
set that setting when their cluster does not.  Every batch run writes into a folder
of its own, so no run deletes another run's output; a new result replaces an
old one by being published (registered or returned) in its place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{shared_dir(spark)}/reelhouse/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which every run of a job over the same source goes on where the last one stopped."""
    return f"{shared_dir(spark)}/reelhouse/{job}/source-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/reelhouse/_lineage")
    return spark.sparkContext.getCheckpointDir()

"""Where jobs write their outputs.

Jobs that persist results write below the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be shared storage that
every executor can reach.  Each run gets a folder of its own, so a job never
overwrites a path that is being read.  Only a local session without a
checkpoint folder gets a fresh temporary one.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing locally."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="claimwise-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path for one run of ``job`` that no earlier run has used."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/claimwise-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"

"""Where iterative jobs cut their lineage.

Jobs that iterate (label propagation, night-by-night merges) write each
step to the cluster's shared checkpoint folder, named by the session setting
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()

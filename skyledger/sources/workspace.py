"""Where jobs keep the tables they write.

Every job that persists data (staging, history, warehouse, checkpoints) writes
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  That
folder is visible to all executors and survives the loss of any one of them,
which is what lineage cuts and versioned tables need.  A private folder is only
created when the setting is absent and Spark runs in local mode (tests,
laptops); on a cluster an absent setting is an error, because a machine-local
temporary folder would not be visible to the other executors.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext).  When neither is set and the master is
    local, a private folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            # The context appends a unique child folder; its parent is the shared root.
            configured = current.rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="skyledger-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_root(spark: SparkSession, source_dir: str, area: str) -> str:
    """Folder for one area ("warehouse", "staging", ...) fed by ``source_dir``.

    Different source folders get different roots, so two warehouses built from
    two source sets never overwrite each other.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/skyledger/{tag}/{area}"

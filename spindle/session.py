"""Session settings and shared working folders.

Jobs that write (exports, status tables, stream sinks, checkpoints) need a folder
that every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the running session. Only when the
setting is absent (a local run or a test) is a private folder created.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings a report job expects; adaptive execution re-plans joins and
#: coalesces partitions from measured shuffle sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "spindle", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set.
    When neither is set, a local session gets a new private folder, registered as the
    checkpoint folder; on a cluster, whose machines don't share one, that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="spindle-")
        log.warning("spark.checkpoint.dir is unset; using private folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write tables (bronze, silver, gold, reports, stream sinks) put them under a
folder that every executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and only replaced by a fresh local
folder when the session has none, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints, set up when missing."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bazaar-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so that later stages never recompute it.

    Uses a reliable checkpoint in the shared folder, so a lost executor does not force a
    recomputation that could differ (for example after range sampling).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

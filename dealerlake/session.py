"""Session settings and the shared working folder.

Jobs that materialise intermediate results or write tables need a folder
that every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session and never invented
here, so a job on a cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a long batch job over a large feed wants: adaptive re-planning,
# runtime skew splitting for joins on hot keys (the fleet buyer's phone),
# and coalescing of small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "dealerlake") -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` and ``shuffle_partitions`` apply only when given, so a job
    started by spark-submit keeps the cluster's master and sizing.
    ``checkpoint_dir`` is applied only when the session has none, as a local
    run or a test needs; on a cluster the configured shared folder is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder for checkpoints and job-owned tables."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/dealerlake/{purpose}-{uuid.uuid4().hex[:12]}"

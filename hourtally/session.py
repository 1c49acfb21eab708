"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. ANSI mode makes sums raise on overflow instead
# of wrapping; duplicate JSON keys keep their last value, as the decoder needs.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Kept results get as many partitions as their size asks for, so a small batch is written as few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A task sums its share of the input in memory before the shuffle, so shares stay small however large the input is.
    "spark.sql.files.maxPartitionBytes": "32m",
    # After the shuffle it holds the groups of its share in memory, which take many times the bytes it read.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "hourtally",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        if key == "spark.sql.session.timeZone":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``, which on a cluster must name a shared file
    system and must be set. Only a local session may leave it unset; it then gets
    a fresh local folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="hourtally-", dir=os.environ.get("TMPDIR", "/tmp"))
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

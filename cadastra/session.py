"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (iterative graph jobs, streams,
metric-state stores) write under the folder the cluster names in
``spark.checkpoint.dir``; it must be storage every executor can reach.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Broadcast joins are chosen only from measured sizes: the static planner's
# estimate (which, for example, ignores how many rows an explode emits) is
# never trusted, while adaptive execution still broadcasts a side whose
# materialised shuffle output is under 10 MB.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints of iterative jobs go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Many shuffle partitions, coalesced at run time to ~256 MB each, so one
    # setting fits both small and very large inputs.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
}


def build_session(master: str | None = None, app_name: str = "cadastra", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one the session names in ``spark.checkpoint.dir`` (or that was
    set on the context).  Where neither is set, a session that runs in one
    process gets a temporary folder of its own; on a cluster that is an
    error, because executors could not share such a folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            root = tempfile.mkdtemp(prefix="cadastra-checkpoints-")
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back:
    later steps share one computation and survive lost executors."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    copy._stored_path = path
    return copy


def discard(copy: DataFrame) -> None:
    """Remove the files behind a result of :func:`stored` that no later step
    reads; other DataFrames are left alone."""
    if path := getattr(copy, "_stored_path", None):
        spark = copy.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Does a file or folder lie at ``path``, in whatever storage?"""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)

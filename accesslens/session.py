"""Session settings and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library expects.  Instants are reported in UTC.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Folders that `stored` has written and not removed yet.
_STORED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the session's `spark.checkpoint.dir`, or else the folder given to
    `setCheckpointDir`.  In local mode a folder is chosen when neither is set;
    on a cluster that is an error, since executors could not share it.
    """
    context = spark.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.path.join(os.environ.get("TMPDIR", "/tmp"), "accesslens-checkpoints")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/accesslens/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what led to them, and Spark knows the table's real size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    _STORED.add(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that `stored` wrote in this process, once nothing reads it any more."""
    path = getattr(table, "stored_at", None)
    if path in _STORED:
        _STORED.remove(path)
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

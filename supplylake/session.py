"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Set what every job relies on: timestamps are read and shown in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job-owned tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session may leave it unset: it then uses a folder under the SQL
    warehouse.  Elsewhere executors would not see each other's files, so the
    missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root, owned by one run of ``job``."""
    return f"{shared_root(spark)}/supplylake/{job}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new shared folder for one run, which goes when the session's JVM ends."""
    path = job_folder(spark, job)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a shared scratch folder and read back.

    This cuts its lineage: later uses read the rows instead of computing them
    again, and a lost executor costs no more than the tasks it ran.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, job) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

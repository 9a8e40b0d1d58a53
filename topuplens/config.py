"""Session settings and shared folders used by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Log times carry no zone; they are read as UTC wall-clock time.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so timestamps print and bucket as UTC."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, batch tables and lineage cuts live below it,
    so every executor and a restarted driver see the same files.  A folder
    given to ``SparkContext.setCheckpointDir`` serves when the setting is
    absent.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return folder.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` materialised with a reliable checkpoint in the shared folder.

    Cuts the lineage so later passes read the written rows instead of
    recomputing them, and a lost executor costs a re-read, not a recompute.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/topuplens/rdd-checkpoints")
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/topuplens/{job}/{uuid.uuid4().hex}"

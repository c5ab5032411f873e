"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make the session read and show times as UTC.

    Export times carry no zone and are defined as UTC; the session zone decides
    how text is parsed into instants and how ``year(ts)`` is taken.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by every executor.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local
    session without that setting gets a fresh temporary folder, which is then
    registered as the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running jobs on a cluster"
        )
    base = tempfile.mkdtemp(prefix="acbflow-")
    spark.sparkContext.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/acbflow/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Cuts the lineage of stage outputs that several later steps read (so they are
    neither recomputed nor re-planned) and survives the loss of executors, since
    the files sit on shared storage. The folder is new for every call.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)

"""Session-level helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this names shared storage that every executor can reach, and
    a cluster session without it is refused: a folder on the driver's disk
    would not survive the loss of the machine that wrote it.  A local session
    (a single machine, as in tests) without one gets a fresh folder, so that
    ``DataFrame.checkpoint`` and written tables work the same way.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
            current = tempfile.mkdtemp(prefix="padron-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Several later steps can start from the files instead of computing ``df``
    again, and Spark knows the size of the result when it plans them.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Renames a file or folder on any storage that Spark can reach; False, with nothing done, if ``target`` exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(target)):
        return False
    files.mkdirs(path(target).getParent())
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not rename {source} to {target}")
    return True

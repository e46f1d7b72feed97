"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that checkpoints and intermediate tables go to.

    This is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach.  Only a local-mode session without the setting gets
    a fresh local folder (recorded in the session); on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where one expensive intermediate (a split scan, a classification)
    feeds several branches of a plan: without it Spark would recompute the
    intermediate, shuffles included, once per branch.  The written table
    also cuts the lineage, so a lost executor re-reads it instead of
    recomputing it.  Staged folders stay under the checkpoint root.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_branches(df: DataFrame, purpose: str, branch: str) -> DataFrame:
    """Write one folder per value of the string column ``branch`` and read all back.

    The schema is passed on, since an empty result leaves no file to infer it from.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.partitionBy(branch).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def numbered_names(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """The numbers after ``prefix`` in the names of what lies in ``folder``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit()]


def is_missing_path(err: Exception) -> bool:
    """True when a read failed because its path does not exist (yet)."""
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text

"""Where jobs write their tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session
    without the setting gets a fresh temporary folder of its own, which is
    then also registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running load jobs")
    root = tempfile.mkdtemp(prefix="carestar-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` worked out now and kept in the checkpoint folder, so that its readers do not work it out again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def kept_lines(df: DataFrame) -> DataFrame:
    """``df`` worked out now and kept as Parquet beside the checkpoints, for frames with a row per line or fact.

    Compressed columns take a fraction of the room of checkpointed or cached rows, need no
    executor memory, and each reader reads only the columns it uses.
    """
    path = new_work_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the cluster's parallelism if it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism

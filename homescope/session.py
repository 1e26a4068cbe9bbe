"""Session helpers: the shared work folder and session defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor
    can reach). In local mode, where every task runs in this process, a
    private folder is created and registered when the setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="homescope-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, never-reused path under the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``SparkContext.checkpoint`` has a directory to write into."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))


def cut_lineage(df):
    """Materialize ``df`` reliably (survives executor loss) and return the result."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df):
    """A small table, such as statistics per dataset, written out and read again.

    Spark then knows its true size before it plans a join: a small one is sent to the tasks of
    the large side, which stays where it is; a large one is joined by a shuffle as usual.
    """
    path = new_work_path(df.sparkSession, "statistics")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df):
    """``df`` over at least as many partitions as the cluster has cores.

    Python-heavy steps (tree walks, gradient passes) run one task per
    partition; a table stored in a few large files would otherwise keep most
    cores idle. Frames already split wider are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

"""Where jobs keep intermediate tables.

Intermediate and scratch tables live under the folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), which every
executor can reach. Only a session in local mode, where driver and executors
are one process, gets a temporary folder when none is named. What a job stages
while it stores its results is removed at its end (``intermediates``); a job that
returns rows still to be computed leaves its stages in place.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: The folders that the running job has made for its stages.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails clearly when a cluster names none."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run's tables."""
    return f"{shared_root(spark)}/ordermart/{name}-{uuid.uuid4().hex[:12]}"


def _stage_path(spark: SparkSession, name: str) -> str:
    """A new folder for a stage, owned by the job that runs."""
    path = scratch_path(spark, name)
    if (own := _made.get()) is not None:
        own.append(path)
    return path


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, every folder that is staged inside, also after a failure.

    Everything computed from these stages must be stored or collected by then.
    """
    token = _made.set([])
    try:
        yield
    finally:
        own = _made.get()
        _made.reset(token)
        for path in own:
            remove_path(spark, path)


def spread(df):
    """``df`` spread over all cores when it has fewer partitions than cores.

    A small input stored as a single split would otherwise run every later
    step in one task; a large input already has enough splits and is left
    alone, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stage(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet under the shared root and read it back.

    This cuts the lineage of an expensive intermediate that several outputs
    share: each output then scans only the columns it needs, and a lost
    executor costs a re-read, not a recomputation. The staged copy has at
    least one file per core, so the outputs read it in parallel.
    """
    path = _stage_path(spark, name)
    spread(df).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), path


def staged(df, name: str):
    """``df`` written to the shared folder and read back, with the schema it had.

    The lineage ends there: a lost executor costs a re-read of its files. A
    join with the stored copy sees a plain shuffle on that side, which lets
    adaptive execution broadcast it by its real size or split a hot key.
    """
    spark = df.sparkSession
    path = _stage_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)

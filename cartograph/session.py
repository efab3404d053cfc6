"""Session construction and shared working folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


ROWS_PER_TASK = 500_000  # rows that one task sorts or counts after a shuffle
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def build_session(master: str | None = None, app_name: str = "cartograph", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and a UTC session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and artifacts below it, so that lost executors
    never take state with them. A session without the setting is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared checkpoint folder of the session."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/cartograph/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint a small intermediate table that several later steps read, into the shared folder.

    It is computed once and later steps read the written copy, so the plan above it is not repeated
    and a lost executor cannot take it along.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_tasks(rows: DataFrame) -> int:
    """Tasks for a shuffle of ``rows``: one for every ``ROWS_PER_TASK`` of them, and no fewer than there are cores.

    A fixed number of tasks would each need more memory as the table grows. Counting a stored table reads no column.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


@contextmanager
def more_shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Let the shuffles of jobs that run inside have at least ``tasks`` tasks, also those that Spark adds for grouping."""
    before = spark.conf.get(_SHUFFLE_TASKS)
    spark.conf.set(_SHUFFLE_TASKS, str(max(int(before), tasks)))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_TASKS, before)

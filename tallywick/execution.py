"""Spark execution helpers for checkpointing, broadcasting, partitioning and concurrent actions."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 500_000

Result = TypeVar("Result")


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint dir if unset.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only local mode falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallywick-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss.

    Jobs call this on an aggregate that feeds several results, so the log is scanned only once.
    """
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the estimated size fits in ``max_bytes``.

    The estimate assumes a flat schema. Larger inputs are left to a shuffle join.
    """
    return _broadcast_if_within_limit(materialize(rows), max_bytes)


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    by: Sequence[str] = (),
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Join each row to its group's ``summary`` row.

    Join keys must not be null. Without keys, ``summary`` must have at most one row and is read as
    a scalar subquery. Set ``is_stored`` if ``summary`` is already materialized.
    """
    if by:
        materialized_df = summary if is_stored else materialize(summary)
        return rows.join(
            _broadcast_if_within_limit(materialized_df, BROADCAST_BYTES), list(by)
        )
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("summary", summary_struct).select(*rows.columns, "summary.*")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost Spark cannot estimate from its input size.

    In local mode this is the number of cores. A cluster may still be scaling up, so there
    ``spark.sql.shuffle.partitions`` is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def num_partitions_for_rows(n_rows: int) -> int:
    """Return the partition count that lets each task group or sort its narrow rows in memory."""
    return max(1, math.ceil(n_rows / ROWS_PER_TASK))


def num_partitions_for_files(df: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count that gives each task at most ``bytes_per_task`` of input files.

    The size comes from plan statistics, so no rows are read.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(get_parallelism(df.sparkSession), math.ceil(size_bytes / bytes_per_task))


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``wanted`` settings, skipping any already set on the session."""
    session_conf = spark.conf.getAll
    missing_conf = {
        key: value for key, value in wanted.items() if key not in session_conf
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores before a compute-heavy step.

    Adaptive query execution sizes partitions by input bytes and would give it too few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _broadcast_if_within_limit(df: DataFrame, max_bytes: int) -> DataFrame:
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(8 * len(df.columns)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"

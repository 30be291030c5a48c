"""Lineage truncation for long jobs, to avoid recomputation and free stale shuffle files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.execution import materialize


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files.

    Recovery starts from the checkpoint, so those files are no longer needed. Without explicit
    cleanup, they stay on the executors' disks until garbage collection triggers their removal.
    """
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed

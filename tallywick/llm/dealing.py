"""Deterministic salted partitioning that spreads a task's rows evenly and is safe to retry."""

from __future__ import annotations

from collections import Counter

from pyspark import TaskContext


class SaltedPartitioner:
    """Assigns partitions by row hash, spreading duplicates of a row over consecutive partitions.

    Plain hash partitioning would send all duplicates to one partition. Round-robin would depend on
    row order, which may change on a retry. Duplicates are interchangeable, so their order is safe.
    """

    def __init__(self, num_partitions: int) -> None:
        self._parts = num_partitions
        self._task = TaskContext.get().partitionId()
        self._repeats = Counter()

    def part_for(self, row_hash: int) -> int:
        """Return the partition for the next row with this hash."""
        occurrence = self._repeats[row_hash]
        self._repeats[row_hash] += 1
        return (row_hash + occurrence + (self._task if occurrence else 0)) % self._parts

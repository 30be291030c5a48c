"""Stateful aggregations for the daily streams, backed by Spark's state store.

These aggregations run in update mode: a micro-batch emits only the keys it updates, so its cost
depends on its own size and not on how much data was processed before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.tallies import compute_metric_increments


def with_batch_stage(df: DataFrame) -> DataFrame:
    """Add a ``stage`` column identifying the micro-batch in which each row arrived."""
    return df.withColumn("stage", _current_stage())


def deduplicate_members(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream of metric entries, emitting each member only in its first batch."""
    return compute_metric_increments(entries_df, keys).filter(
        F.col("stage") == F.col("last_stage")
    )


def flag_first_matches(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """For each key and named condition, flag whether this is the first micro-batch with a match."""
    matching_stages = {
        name: F.when(condition, F.col("stage"))
        for name, condition in conditions.items()
    }
    single_stage_aggregates = [
        F.when(F.min(stage) == F.max(stage), F.min(stage)).alias(name)
        for name, stage in matching_stages.items()
    ]
    flags = {name: F.col(name) == _current_stage() for name in conditions}
    return (
        with_batch_stage(df)
        .groupBy(*keys)
        .agg(*single_stage_aggregates)
        .withColumns(flags)
    )


def _current_stage() -> Column:
    """Identify the current micro-batch by its start time, which Spark preserves on replay."""
    return F.unix_micros(F.current_timestamp())

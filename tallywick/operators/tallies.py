"""Exact incremental counts and distinct counts, broken down by arrival stage.

Distinct counts are not additive across stages, but first occurrences are: each member (a counted
ID) contributes 1 in the first stage where it appears. Plain counts use the same schema by treating
each stage as a member that contributes its row count. A single aggregation then handles any mix
of metrics, in both batch and streaming, where the stage is the micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.actions import is_like, is_view


def feed_metric_entries(
    feed_df: DataFrame, by: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Build metric entries for feed users, views and likes."""
    count_conditions = {"n_views": is_view(), "n_likes": is_like(), **extra_counts}
    return _to_metric_entries(
        feed_df, by, {"n_users": F.col("user_id")}, count_conditions
    )


def message_metric_entries(
    messages_df: DataFrame, by: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Build metric entries for senders, receivers and messages with a non-null sender."""
    distinct_cols = {"n_senders": F.col("user_id"), "n_receivers": F.col("receiver_id")}
    return _to_metric_entries(
        messages_df,
        by,
        distinct_cols,
        {"n_messages": F.isnotnull("user_id"), **extra_counts},
    )


def compute_metric_increments(entries_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the first ``stage``, ``last_stage`` and ``gain`` per group, metric and member.

    A metric's value at any stage is the cumulative sum of ``gain``. Map-side partial aggregation
    combines entries before the shuffle, so a very active user does not cause skew.
    """
    return entries_df.groupBy(*by, "metric", "member").agg(
        F.min("stage").alias("stage"),
        F.max("stage").alias("last_stage"),
        F.coalesce(F.sum("amount"), F.lit(1)).alias("gain"),
    )


def metric_totals(
    increments_df: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Sum the increments into one column per metric, which is null if the metric has no entries."""
    agg_exprs = [
        F.sum(F.when(F.col("metric") == name, F.col("gain"))).alias(name)
        for name in metrics
    ]
    return increments_df.groupBy(*by).agg(*agg_exprs)


def _to_metric_entries(
    events_df: DataFrame,
    by: Sequence[str],
    distinct_cols: Mapping[str, Column],
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Explode each event into one entry per metric. Requires an integer ``stage`` column.

    ``distinct_cols`` maps each distinct-count metric to its ID column, and ``count_conditions``
    maps each row-count metric to its filter condition.
    """
    entries = [
        *(
            _entry(metric, id_col, F.when(id_col.isNull(), 0))
            for metric, id_col in distinct_cols.items()
        ),
        *(
            _entry(metric, F.col("stage"), F.when(condition, 1).otherwise(0))
            for metric, condition in count_conditions.items()
        ),
    ]
    return events_df.select(*by, "stage", F.inline(F.array(*entries)))


def _entry(metric: str, member: Column, amount: Column) -> Column:
    """Build an entry struct. A null ``amount`` counts the member once, regardless of duplicates."""
    return F.struct(
        F.lit(metric).alias("metric"),
        member.cast("long").alias("member"),
        amount.alias("amount"),
    )

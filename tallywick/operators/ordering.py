"""Running totals over groups of any size, used for ranks, exact quantiles and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.execution import materialize


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``.

    ``group_cols`` must not contain nulls, and ``order_col`` must be unique within a group.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    into roughly equal partitions regardless of group skew. Each partition is summed independently
    and then offset by the totals of the preceding partitions. Range boundaries are sampled, so the
    partitioned data is materialized: both consumers and any retried task must see the same ones.
    """
    partitioned_df = df.repartitionByRange(*group_cols, order_col).withColumn(
        "range_id", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    range_key = [*group_cols, "range_id"]

    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*range_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    range_sums_df = materialized_df.groupBy(*range_key).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = range_sums_df.select(
        *range_key,
        *(
            F.sum(name).over(preceding_ranges).alias(f"{name}_before")
            for name in weight_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    running_totals = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in weight_cols
    }
    return (
        materialized_df.join(offsets_df, range_key)
        .withColumns(running_totals)
        .drop("range_id")
    )

"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.labels import or_unknown

SEGMENT_COLUMNS = ("os", "source", "country")


def single_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for generating keys with ``cross_join_values``."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def cross_join_values(rows: DataFrame, **column_values: Iterable) -> DataFrame:
    """Cross join ``rows`` with small lists of literal values, adding one column per keyword."""
    for name, values in column_values.items():
        rows = rows.withColumn(name, F.explode(F.lit(list(values))))
    return rows


def pad_with_null_rows(rows: DataFrame, **keys: Iterable) -> DataFrame:
    """Add a row of nulls for each combination of ``keys``.

    Aggregates ignore the nulls, so every combination gets a result even if it has no data.
    """
    padding_df = cross_join_values(single_row(rows.sparkSession), **keys)
    return rows.unionByName(padding_df, allowMissingColumns=True)


def sum_by(
    rows: DataFrame, group_cols: Sequence[Column | str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` per group, keeping the original column names."""
    return rows.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def unpivot_columns(
    rows: DataFrame, id_cols: Sequence[str], name: str, **values: Column | str
) -> DataFrame:
    """Unpivot ``values``, storing each keyword in column ``name`` and its value in ``value``."""
    aliased_cols = [
        (F.col(value) if isinstance(value, str) else value).alias(label)
        for label, value in values.items()
    ]
    return rows.select(*id_cols, *aliased_cols).unpivot(
        list(id_cols), list(values), name, "value"
    )


def unpivot_segments(
    rows: DataFrame,
    id_cols: Sequence[str],
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Unpivot ``segment_cols`` into ``variable`` (the column name) and ``segment`` (its value)."""
    segments_df = rows.select(*id_cols, *map(or_unknown, segment_cols))
    return segments_df.unpivot(list(id_cols), list(segment_cols), "variable", "segment")


def transpose(
    summary_df: DataFrame,
    pivot_col: str,
    labels: Sequence[str],
    statistics: Mapping[str, Column],
) -> DataFrame:
    """Transpose one row per label into one row per ``statistic``, with a column for each label.

    Statistics for a label missing from ``summary_df`` are evaluated on a row of nulls.
    """
    agg_exprs = [
        F.max(name).alias(name) for name in summary_df.columns if name != pivot_col
    ]
    padded_df = (
        pad_with_null_rows(summary_df, **{pivot_col: labels})
        .groupBy(pivot_col)
        .agg(*agg_exprs)
    )
    stat_cols = {name: value.cast("double") for name, value in statistics.items()}
    pivot_exprs = [
        F.max(F.when(F.col(pivot_col) == label, F.col("value"))).alias(label)
        for label in labels
    ]
    return (
        unpivot_columns(padded_df, [pivot_col], "statistic", **stat_cols)
        .groupBy("statistic")
        .agg(*pivot_exprs)
    )

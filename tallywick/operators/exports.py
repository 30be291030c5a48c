"""Parsing of TSV log exports and reconciliation against the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.execution import repartition_across_cores
from tallywick.functions.parsing import parse_field
from tallywick.sources.schemas import MESSAGE_EVENT

NULL_MARKER = r"\N"

_COPIES_PER_CHUNK = 10_000


def parse_lines(
    lines: DataFrame, schema: StructType, allow_nulls: bool = True
) -> DataFrame:
    """Deduplicate the input rows, parse each line against ``schema`` and add a ``status`` column.

    The parsed fields are null unless the status is ``ok``. ``bad_shape`` means a null line or the
    wrong number of fields; ``bad_value`` means a field cannot be parsed as its type. Values are
    not trimmed or unquoted.
    """
    raw_fields = {
        field.name: F.get("texts", index) for index, field in enumerate(schema)
    }
    parsed_fields = {
        field.name: F.when(
            raw_value != NULL_MARKER, parse_field(raw_value, field.dataType)
        )
        for field, raw_value in zip(schema, raw_fields.values())
    }
    has_bad_value = F.lit(False)
    for name, raw_value in raw_fields.items():
        has_bad_value |= (
            F.isnull(name) & (raw_value != NULL_MARKER)
            if allow_nulls
            else F.isnull(name)
        )
    status = (
        F.when(~F.array_size("texts").eqNullSafe(len(schema)), "bad_shape")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    output_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in schema.names
    ]
    return (
        lines.distinct()
        .withColumn("texts", F.split("line", "\t"))
        .withColumns(parsed_fields)
        .withColumn("status", status)
        .select(*lines.columns, "status", *output_cols)
    )


def count_log_matches(df: DataFrame, messages: DataFrame, count_col: str) -> DataFrame:
    """Add ``count_col`` with the number of log rows that match each message in ``df``.

    Exports have second precision, so log timestamps are truncated to the second before the join.
    """
    truncated_messages = messages.withColumn("ts", F.window("ts", "1 second").start)
    log_counts = truncated_messages.groupBy(*MESSAGE_EVENT.names).agg(
        F.count("*").alias(count_col)
    )
    return df.join(log_counts, MESSAGE_EVENT.names, "left").fillna({count_col: 0})


def find_missing_messages(exported: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each exported message's count in the export and the log, and the number to backfill.

    Identical messages can occur within one second, so an existence check is not enough.
    """
    export_counts = exported.groupBy(*MESSAGE_EVENT.names).agg(
        F.count("*").alias("n_exported")
    )
    n_missing = F.greatest(F.col("n_exported") - F.col("n_logged"), F.lit(0))
    return count_log_matches(export_counts, messages, "n_logged").withColumn(
        "n_added", n_missing
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks to avoid skew."""
    chunk_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk)))
    chunks = df.filter(F.col(count_col) > 0).withColumn("first_copy", chunk_start)
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + chunk - 1, F.col(count_col))
    )
    return (
        repartition_across_cores(chunks)
        .withColumn("copy", F.explode(copy_indices))
        .drop(count_col, "first_copy", "copy")
    )

"""Idempotent file ingestion, using content hashes to skip input that was already ingested."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import broadcast_if_small
from tallywick.sources.folders import Folder
from tallywick.sources.inputs import InputTable
from tallywick.sources.schemas import TEXT, columns
from tallywick.sources.tables import UnpartitionedTable


def compute_content_hash(df: DataFrame) -> str:
    """Return an order-independent hash of the rows that is sensitive to duplicate counts."""
    return df.agg(_fingerprint(df.columns)).first()[0]


def ingest_new_files(
    table: InputTable,
    data_dir: str,
    folder: Folder,
    write_batch: Callable[[str, DataFrame], None],
) -> None:
    """Call ``write_batch`` with the rows of the table's files not yet ingested into ``folder``.

    Files are identified by content rather than path, so they must be immutable once written.
    ``write_batch`` also receives a delivery ID. A retry after a failure reuses that ID as long as
    the input is unchanged, and the callback must then overwrite its previous attempt.
    """
    ingested_files = UnpartitionedTable(
        folder / f"{table.name}_files", columns(fingerprint=TEXT)
    )
    df = table.read(folder.spark, data_dir).select(
        *table.schema.names, "_metadata.file_path"
    )
    files = df.groupBy("file_path").agg(
        _fingerprint(table.schema.names).alias("fingerprint")
    )
    new_files = broadcast_if_small(
        files.join(ingested_files.read(), "fingerprint", "left_anti")
    )
    if not new_files.isEmpty():
        fingerprints = new_files.select("fingerprint")
        new_rows = df.join(new_files, "file_path", "left_semi")
        write_batch(compute_content_hash(fingerprints), new_rows.drop("file_path"))
        ingested_files.append_missing(fingerprints, ["fingerprint"])


def _fingerprint(column_names: list[str]) -> Column:
    # xxhash64 skips nulls, so also hash each column's null flag.
    hash_sum = F.sum(
        F.xxhash64(*column_names, *map(F.isnull, column_names)).cast("decimal(28,0)")
    )
    return F.concat(F.lit("rows-"), F.md5(F.concat_ws(" ", F.count("*"), hash_sum)))

"""Writers for report outputs: HTML messages, CSV attachments and chart data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from tallywick.execution import run_concurrently
from tallywick.sources.folders import Folder


def write_outputs(folder: Folder, outputs: Mapping[str, DataFrame]) -> None:
    """Write all outputs concurrently, overwriting any existing versions.

    The file extension selects the format. ``.parquet`` writes a dataset of any size. ``.csv`` and
    ``.html`` (the ``text`` column) write a single human-readable file and are meant for a few rows.
    """
    write_tasks = [
        partial(_WRITERS[name.rpartition(".")[2]], folder, name, rows)
        for name, rows in outputs.items()
    ]
    run_concurrently(folder.spark, write_tasks)


def _write_dataset(folder: Folder, name: str, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(folder.path_of(name))


def _write_csv(folder: Folder, name: str, rows: DataFrame) -> None:
    _write_single_file(
        folder, name, rows.coalesce(1).write.format("csv").option("header", True)
    )


def _write_html(folder: Folder, name: str, rows: DataFrame) -> None:
    _write_single_file(
        folder, name, rows.select("text").coalesce(1).write.format("text")
    )


def _write_single_file(folder: Folder, name: str, writer: DataFrameWriter) -> None:
    """Write to a staging directory and rename the single part file, as Spark picks file names."""
    with folder.staging() as staging_dir:
        writer.save(staging_dir.path)
        (part_file,) = (
            entry for entry in staging_dir.names() if entry.startswith("part-")
        )
        folder.take(staging_dir, part_file, name)


_WRITERS = {"parquet": _write_dataset, "csv": _write_csv, "html": _write_html}

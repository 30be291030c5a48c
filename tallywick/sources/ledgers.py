"""Log-structured Parquet tables with exactly-once batch writes whose cost scales with batch size.

Each batch is written as a new segment. Whenever ``FAN_IN`` segments hold the same number of batches
they are compacted into one, so readers open few directories and write amplification stays low.

A small manifest lists the live segments and is replaced last to commit a write. New segments only
go to directories it does not list, so a failure at any point leaves the table unchanged, and the
directories of compacted segments are reused instead of accumulating. Each table assumes a single
writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from datetime import date
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.execution import materialize, get_parallelism, num_partitions_for_rows
from tallywick.periods import rows_per_day
from tallywick.sources.folders import Folder
from tallywick.sources.tables import TypedTable

FAN_IN = 8

Transform = Callable[[DataFrame], DataFrame]

_MANIFEST = "_manifest.json"
# Parquet readers skip whole pages, so small pages make data skipping on ``cell`` more selective.
_PAGE_ROWS = 256


class Segment(NamedTuple):
    """A segment's directory ID (``place``) and the number of batches it contains."""

    place: int
    batches: int


class MicroBatchStore(TypedTable):
    """Stores the output of a stream's micro-batches, partitioned by ``day``.

    ``compact_fn`` optionally reduces the rows of segments during compaction. Rows with an integer
    ``cell`` column are sorted by it, so ``read_near`` can fetch selected cells without a full scan.
    Set ``from_sorted_files`` when batches are read from files that each cover their own range of
    days and cells; such batches are written as is, without a checkpoint or a shuffle.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        compact_fn: Transform | None = None,
        *,
        from_sorted_files: bool = False,
    ) -> None:
        super().__init__(folder, schema)
        self._fold = compact_fn
        self._from_sorted_files = from_sorted_files
        self._order = [name for name in ("day", "cell") if name in schema.names]
        manifest = json.loads(
            folder.read_text(_MANIFEST) or '{"batch": -1, "days": {}}'
        )
        self._last_batch = manifest["batch"]
        self._segments = {
            date.fromisoformat(day): [Segment(*segment) for segment in segments]
            for day, segments in manifest["days"].items()
        }

    def days(self) -> set[date]:
        """Return the days that have data."""
        return set(self._segments)

    def read(self, days: Collection[date]) -> DataFrame:
        """Read all rows for the given days."""
        return self._read({day: self._segments.get(day, []) for day in days})

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose ``day`` and ``cell`` values each appear in ``rows``.

        Cells must come from a fixed range of a few thousand values, such as the minutes of a day.
        """
        if not self._segments:
            return self._no_rows()
        days, cells = rows.agg(F.collect_set("day"), F.collect_set("cell")).first()
        runs = (
            list(run)
            for _, run in groupby(enumerate(sorted(cells)), lambda x: x[1] - x[0])
        )
        predicates = [f"cell BETWEEN {run[0][1]} AND {run[-1][1]}" for run in runs]
        return self.read(days).filter(" OR ".join(predicates) or "false")

    def record(
        self,
        batch_id: int,
        rows: DataFrame,
        row_counts: Mapping[date, int] | None = None,
    ) -> set[date]:
        """Write a batch unless it is already committed, and return the days it covers.

        Unless ``from_sorted_files`` is set, the rows are evaluated once even for a replayed batch,
        because the stream needs this to commit its state. Pass ``row_counts`` to skip counting
        them; it must list exactly the batch's days, each with an upper bound on its row count.
        """
        rows = (
            self._fitted(rows)
            if self._from_sorted_files
            else materialize(self._fitted(rows))
        )
        row_counts = rows_per_day(rows) if row_counts is None else row_counts
        days = set(row_counts)
        n_rows = sum(row_counts.values())
        if batch_id <= self._last_batch or not days:
            return days
        next_segments = {
            day: _plan_next_segments(self._segments.get(day, [])) for day in days
        }
        to_compact = {
            day: self._segments.get(day, [])[len(next_segments[day]) - 1 :]
            for day in days
        }
        if any(to_compact.values()):
            existing_rows = self._read(to_compact)
            rows = rows.unionByName(existing_rows)
            rows = self._fitted(self._fold(rows)) if self._fold else rows
            rows = self._in_ranges(rows, n_rows + existing_rows.count())
        elif not self._from_sorted_files:
            rows = self._in_ranges(rows, n_rows)
        self._write(
            rows, {day: segments[-1].place for day, segments in next_segments.items()}
        )

        live_segments = self._segments | next_segments
        manifest = {
            "batch": batch_id,
            "days": {str(day): live_segments[day] for day in sorted(live_segments)},
        }
        self.folder.write_text(_MANIFEST, json.dumps(manifest))
        self._last_batch, self._segments = batch_id, live_segments
        return days

    def _read(self, segments: Mapping[date, list[Segment]]) -> DataFrame:
        partitions = [
            f"day={day}/segment={seg.place}"
            for day, day_segs in segments.items()
            for seg in day_segs
        ]
        if not partitions:
            return self._no_rows()
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(self.folder.path_of, partitions)).select(
            *self.schema.names
        )

    def _in_ranges(self, rows: DataFrame, n_rows: int) -> DataFrame:
        n_partitions = max(
            get_parallelism(self.folder.spark), num_partitions_for_rows(n_rows)
        )
        return rows.repartitionByRange(n_partitions, *self._order)

    def _write(self, rows: DataFrame, segment_ids: Mapping[date, int]) -> None:
        entries = ", ".join(
            f"DATE '{day}', {segment_id}" for day, segment_id in segment_ids.items()
        )
        writer = (
            rows.withColumn("segment", F.expr(f"map({entries})[day]"))
            .sortWithinPartitions("day", "segment", *self._order[1:])
            .write.partitionBy("day", "segment")
            .option("parquet.page.row.count.limit", _PAGE_ROWS)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.folder.path, "overwrite")


class UpsertTable(TypedTable):
    """A merge-on-read table that upserts named batches in any order, combined by ``merge_fn``.

    Batches are deduplicated by name. Names are retained indefinitely or, if ``remembered`` is set,
    for that many of the most recent batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        merge_fn: Transform,
        remembered: int | None = None,
    ) -> None:
        super().__init__(folder, schema)
        self._merge = merge_fn
        self._remembered = remembered

    def batches(self) -> list[str]:
        """Return the names of the committed batches, most recent first."""
        return self._manifest()[0]

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid until the second upsert from now starts."""
        return self._fitted(self._merge(self._read(self._manifest()[1])))

    def upsert(self, batch: str, rows: DataFrame) -> bool:
        """Upsert a batch unless it is already committed, and return whether it was new."""
        batches, segments = self._manifest()
        if batch in batches:
            return False
        rows = self._fitted(rows)
        next_segments = _plan_next_segments(segments)
        if to_compact := segments[len(next_segments) - 1 :]:
            rows = self._fitted(self._merge(rows.unionByName(self._read(to_compact))))
        rows.write.parquet(self._path_of(next_segments[-1]), "overwrite")
        manifest = {
            "batches": [batch, *batches][: self._remembered],
            "segments": next_segments,
        }
        self.folder.write_text(_MANIFEST, json.dumps(manifest))
        return True

    def _manifest(self) -> tuple[list[str], list[Segment]]:
        manifest = json.loads(
            self.folder.read_text(_MANIFEST) or '{"batches": [], "segments": []}'
        )
        return manifest["batches"], [
            Segment(*segment) for segment in manifest["segments"]
        ]

    def _read(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self._no_rows()
        return self.folder.spark.read.schema(self.schema).parquet(
            *map(self._path_of, segments)
        )

    def _path_of(self, segment: Segment) -> str:
        return self.folder.path_of(f"segment-{segment.place}")


def _plan_next_segments(segments: list[Segment]) -> list[Segment]:
    """Return the segments after one more batch. The last is new and replaces any compacted ones."""
    retained, n_batches = list(segments), 1
    while len(retained) >= FAN_IN - 1 and retained[1 - FAN_IN].batches == n_batches:
        retained = retained[: 1 - FAN_IN]
        n_batches = n_batches * FAN_IN
    used_ids = {segment.place for segment in segments}
    return [
        *retained,
        Segment(next(i for i in count() if i not in used_ids), n_batches),
    ]

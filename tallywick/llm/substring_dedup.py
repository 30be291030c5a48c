"""Exact substring deduplication using a sparse, partitioned suffix array.

Only suffixes that start at anchors (see ``windows``) are sorted. The suffix array is partitioned by
anchor, since suffixes with different anchors cannot share a window.

1. Count anchors by fingerprint. The windows of an anchor that occurs once are unique.
2. Extract and deduplicate the remaining fragments. If a fragment occurs more than once, all of its
   windows are repeated, and only one copy is passed to the next stage.
3. Split anchor groups with too many distinct fragments, using progressively longer context around
   the anchor as the grouping key.
4. Sort each anchor's suffixes with ``suffix_sort`` and use the longest common prefix (LCP) lengths
   to identify unique windows.
5. Remove every window that was not identified as unique.

Fingerprints only select candidates for comparison. Every match is verified against the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.execution import broadcast_if_small
from tallywick.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    split_text_batches,
    expand_run_indices,
)
from tallywick.llm.corpus import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA, select_keyed_texts
from tallywick.llm.lineage import checkpoint_and_release_shuffles
from tallywick.llm.windows import find_anchored_runs, find_repeated_windows

WINDOW_BYTES = 200
MAX_FRAGMENTS_PER_GROUP = 1000

# A ``run`` of windows is packed into a long: start in the high 32 bits, end in the low 32 bits.
_RUN_END_MASK = (1 << 32) - 1
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, run long"
_ANCHOR_SCHEMA = f"{_RUN_SCHEMA}, anchor long, copies long"
_FRAGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, anchor long, lead long, fragment binary, copies long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_group_size: int = MAX_FRAGMENTS_PER_GROUP,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Returns ``doc_id, n_bytes, spans, kept`` for every row. ``spans`` holds the maximal removed byte
    ranges of the UTF-8 text (end-exclusive), and ``kept`` holds the remaining bytes, which may be
    split mid-character. All occurrences are removed, including overlapping ones within a document.
    Substrings never cross document boundaries.

    Nothing is removed from null or short texts. Duplicate rows count as copies of each other, and
    rows with a null id are processed normally. Other columns are ignored, and empty input returns
    no rows.
    """
    if window < 1 or max_group_size < 1:
        raise ValueError("The window and the size of a group must be at least 1.")
    texts = select_keyed_texts(docs)
    anchors = texts.mapInArrow(partial(_count_anchors, window), _ANCHOR_SCHEMA)
    singleton_runs = checkpoint_and_release_shuffles(
        _collect_runs_by_document(
            _sum_copies(anchors, "anchor").where("copies = 1"), "lone"
        )
    )

    candidates = texts.join(singleton_runs, DOC_KEY_COLUMNS, "left").mapInArrow(
        partial(_extract_fragments, window), _FRAGMENT_SCHEMA
    )
    fragments = _split_oversized_groups(candidates, window, max_group_size)
    partitioned = fragments.repartition("anchor").sortWithinPartitions("anchor")
    unmatched_runs = partitioned.mapInArrow(
        partial(_find_unique_runs, window), _RUN_SCHEMA
    )
    unmatched_runs = checkpoint_and_release_shuffles(
        _collect_runs_by_document(unmatched_runs, "unmatched")
    )

    combined_runs = F.concat(
        F.coalesce("lone", F.array()), F.coalesce("unmatched", F.array())
    )
    unique_runs = checkpoint_and_release_shuffles(
        singleton_runs.join(unmatched_runs, DOC_KEY_COLUMNS, "full").select(
            *DOC_KEY_COLUMNS, combined_runs.alias("unique")
        )
    )
    texts_with_runs = texts.join(unique_runs, DOC_KEY_COLUMNS, "left")
    return texts_with_runs.mapInArrow(
        partial(_remove_repeated_spans, window), from_arrow_schema(_RESULT_SCHEMA)
    )


def _sum_copies(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` by key. Other columns identify the occurrence only when the sum is 1."""
    other_columns = [name for name in df.columns if name not in (*keys, "copies")]
    return df.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in other_columns),
    )


def _collect_runs_by_document(runs: DataFrame, output_column: str) -> DataFrame:
    grouped = (
        runs.select(*DOC_KEY_COLUMNS, "run")
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
    )
    return grouped.agg(F.sort_array(F.collect_list("run")).alias(output_column))


def _split_oversized_groups(
    fragments: DataFrame, window: int, max_group_size: int, band_size: int = 16
) -> DataFrame:
    """Deduplicate fragments and split anchor groups until none exceeds ``max_group_size``."""
    distinct_fragments = checkpoint_and_release_shuffles(
        _sum_copies(fragments, "anchor", "lead", "fragment")
    )
    if band_size == 0:
        return distinct_fragments
    group_sizes = distinct_fragments.groupBy("anchor").count()
    skewed_anchors = broadcast_if_small(
        group_sizes.where(F.col("count") > max_group_size)
    )
    if skewed_anchors.isEmpty():
        return distinct_fragments
    subfragments = _split_fragments(
        distinct_fragments.join(skewed_anchors, "anchor", "left_semi"),
        window,
        band_size,
    )
    small_groups = distinct_fragments.join(skewed_anchors, "anchor", "left_anti")
    return small_groups.unionByName(
        _split_oversized_groups(subfragments, window, max_group_size, band_size // 16)
    )


def _split_fragments(fragments: DataFrame, window: int, band_size: int) -> DataFrame:
    """Split fragments into bands of ``band_size`` windows, keyed by the bytes those windows share.

    Bands are numbered from the anchor, so equal windows stay in the same group. With a band size of
    1, the shared bytes are the whole window and each group holds one distinct fragment.
    """
    anchor_offset = F.col("lead")
    last_window = F.length("fragment") - window
    bands = F.sequence(
        F.floor((anchor_offset - last_window) / band_size),
        F.floor(anchor_offset / band_size),
    )
    band_last = anchor_offset - F.col("band") * band_size
    first = F.greatest(band_last - band_size + 1, F.lit(0))
    last = F.least(band_last, last_window)
    shared_bytes = F.substring(
        "fragment", band_last + 1, max(window - band_size + 1, 0)
    )
    return fragments.withColumn("band", F.explode(bands)).select(
        *DOC_KEY_COLUMNS,
        (F.col("start") + first).alias("start"),
        F.xxhash64("anchor", "band", shared_bytes).alias("anchor"),
        (anchor_offset - first).alias("lead"),
        F.substring("fragment", first + 1, last - first + window).alias("fragment"),
        "copies",
    )


def _count_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        runs = find_anchored_runs(*to_byte_buffer(batch["text"]), window)
        anchors, first_indices, copies = np.unique(
            runs.fingerprint, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(runs.doc[first_indices])
                    for name in DOC_KEY_COLUMNS
                },
                "run": (runs.start[first_indices] << 32) + runs.end[first_indices],
                "anchor": anchors,
                "copies": copies,
            }
        )


def _extract_fragments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of runs not listed in ``lone``, with copy counts per batch slice."""
    for batch in split_text_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        runs, raw_bytes = find_anchored_runs(data, offsets, window), data.tobytes()
        doc_indices, _ = expand_run_indices(
            batch["lone"].value_lengths().fill_null(0).to_numpy()
        )
        singleton_starts = offsets[doc_indices] + (
            batch["lone"].flatten().to_numpy() >> 32
        )
        starts = offsets[runs.doc] + runs.start
        ends = offsets[runs.doc] + runs.end + window - 1

        seen: dict[bytes, list[int]] = {}
        for index in np.flatnonzero(
            ~np.isin(starts, singleton_starts, assume_unique=True)
        ).tolist():
            seen.setdefault(raw_bytes[starts[index] : ends[index]], [index, 0])[1] += 1
        first_indices, copies = np.array(list(seen.values()), np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(runs.doc[first_indices])
                    for name in DOC_KEY_COLUMNS
                },
                "start": runs.start[first_indices],
                "anchor": runs.fingerprint[first_indices],
                "lead": runs.anchor[first_indices] - runs.start[first_indices],
                "fragment": pa.array(seen.keys(), pa.binary()),
                "copies": copies,
            }
        )


def _find_unique_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each single-copy fragment's runs before its first repeated window and after its last.

    Unique windows between two repeated windows can be ignored, since those two cover their bytes.
    """
    for batch in _rebatch_by_anchor(batches):
        anchors = batch["anchor"].to_numpy()
        batch = batch.filter(np.isin(anchors, anchors[batch["copies"].to_numpy() == 1]))
        if len(batch) == 0:
            continue
        group_sizes = np.bincount(
            np.cumsum(run_start_mask(batch["anchor"].to_numpy())) - 1
        )
        repeat_start, repeat_end = find_repeated_windows(
            batch["fragment"], batch["lead"].to_numpy(), group_sizes, window
        )
        start = batch["start"].to_numpy()
        is_single_copy = batch["copies"].to_numpy() == 1
        window_counts = np.diff(to_byte_buffer(batch["fragment"])[1]) - window + 1
        for run_start, run_end in (
            (start, start + repeat_start),
            (start + repeat_end, start + window_counts),
        ):
            runs = batch.select(DOC_KEY_COLUMNS).append_column(
                "run", pa.array((run_start << 32) + run_end)
            )
            yield runs.filter(is_single_copy & (run_start < run_end))


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``anchor`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        results = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["unique"]):
            raw_bytes = text.as_buffer().to_pybytes()
            unique_runs = (
                sorted(runs.values.to_numpy().tolist()) if runs.is_valid else []
            )
            spans = _compute_repeated_spans(unique_runs, len(raw_bytes), window)
            boundaries = [
                0,
                *(offset for span in spans for offset in span),
                len(raw_bytes),
            ]
            kept_bytes = b"".join(
                raw_bytes[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            results.append(
                dict(
                    zip(
                        _RESULT_SCHEMA.names,
                        (doc_id.as_py(), len(raw_bytes), spans, kept_bytes),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _compute_repeated_spans(
    unique_runs: list[int], n_bytes: int, window: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by the windows outside ``unique_runs``."""
    spans, prev_end = [], 0
    for run in [*unique_runs, (n_bytes - window + 1) << 32]:
        if run >> 32 > prev_end:
            start = spans.pop()[0] if spans and spans[-1][1] >= prev_end else prev_end
            spans.append((start, (run >> 32) - 1 + window))
        prev_end = run & _RUN_END_MASK
    return spans

"""Executor-side candidate filters for the line similarity join (Xiao et al., 2008).

No filter drops a pair whose Jaccard similarity reaches the threshold ``t``:

- Prefix: with words ordered rarest first, two similar lines share one of their first
  ``size - ceil(t * size) + 1`` words. A line is indexed under each of these.
- Length: a matching line has at least ``t * size`` words.
- Position: the words from the first shared word onwards must supply the whole overlap. This gives
  each posting a ``reach``, the maximum size of a line it can match.
- Bitmap: each word flips one bit of its line's bitmap, so the Hamming distance of two bitmaps is at
  most the number of words in which their lines differ (Sandes et al., 2020). Longer lines get wider
  bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tallywick.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    run_start_mask,
    slice_by_weight,
    counts_to_offsets,
    expand_run_indices,
)
from tallywick.llm.corpus import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA
from tallywick.llm.count_table import cell_index
from tallywick.llm.fingerprints import (
    SET_DIGEST_SCHEMA,
    mix64,
    set_digests,
    word_hashes,
)

LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line"]
EARLIER_LINE_KEY_COLUMNS = [f"earlier_{name}" for name in LINE_KEY_COLUMNS]
SKETCH_SCHEMA = f"{DOC_KEY_SCHEMA}, line int, {SET_DIGEST_SCHEMA}, size int, prefix binary, bitmap binary"
POSTINGS_SCHEMA = "bucket int, width long, postings binary"
CANDIDATE_SCHEMA = f"{DOC_KEY_SCHEMA}, line int, earlier_doc_key long, earlier_text_key int, earlier_line int"

# Supported bitmap widths, in 64-bit words.
_BITMAP_WIDTHS = np.array([1, 2, 4, 8, 16, 32])
_POSTINGS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 16


class PostingListPartitioning(NamedTuple):
    """The partition count for each count-table cell (``parts``) and the number of buckets."""

    parts: Broadcast
    buckets: int


def sketch_lines(
    texts: pa.RecordBatch, frequency_ranks: np.ndarray, percent: int
) -> pa.RecordBatch:
    """Build a ``SKETCH_SCHEMA`` row for every line that has words.

    ``frequency_ranks`` ranks the count-table cells from 0 (rarest) to 255.
    """
    lines = pc.split_pattern(texts["text"], "\n")
    doc_idx, line_numbers = expand_run_indices(lines.value_lengths().to_numpy())
    words, offsets = word_hashes(lines.flatten())
    nonblank_idx = np.flatnonzero(np.diff(offsets))
    line_idx = np.arange(len(nonblank_idx), dtype=np.min_scalar_type(len(nonblank_idx)))
    line_idx = np.repeat(line_idx, np.diff(offsets)[nonblank_idx])

    order = np.argsort(
        (frequency_ranks[cell_index(words)].astype(np.uint64) << 56) | (words >> 8)
    )
    words = words[order[np.argsort(line_idx[order], kind="stable")]]
    is_distinct = run_start_mask(line_idx, words)
    words = words[is_distinct]
    sizes = np.bincount(line_idx[is_distinct])
    offsets = counts_to_offsets(sizes)

    prefix_lengths = sizes - _min_match_size(sizes, percent) + 1
    prefix_line_idx, position = expand_run_indices(prefix_lengths)
    prefixes = words[offsets[prefix_line_idx] + position].astype(np.uint32)

    num_bits = 64 * _bitmap_width(_max_match_size(sizes, 0, percent))
    bit_offsets = counts_to_offsets(num_bits)
    bit_idx = (words >> 32).astype(np.int64) & np.repeat(num_bits - 1, sizes)
    flip_counts = np.bincount(
        np.repeat(bit_offsets[:-1], sizes) + bit_idx, minlength=bit_offsets[-1]
    )
    return pa.record_batch(
        {
            **{
                name: texts[name].take(doc_idx[nonblank_idx])
                for name in DOC_KEY_COLUMNS
            },
            "line": line_numbers[nonblank_idx].astype(np.int32),
            **set_digests(words, offsets),
            "size": sizes.astype(np.int32),
            "prefix": to_binary_array(prefixes, counts_to_offsets(prefix_lengths)),
            "bitmap": to_binary_array(
                np.packbits(flip_counts.astype(np.uint8) & 1), bit_offsets // 8
            ),
        }
    )


def unpack_prefix_words(prefixes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes of the prefixes, and the length of each prefix."""
    data, offsets = to_byte_buffer(prefixes)
    return data.view(np.uint32), np.diff(offsets) // 4


def emit_postings(
    sketches: pa.RecordBatch,
    partitioning: PostingListPartitioning,
    percent: int,
    *,
    probes: bool,
    to_all_parts: bool = False,
    only_cells: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield ``POSTINGS_SCHEMA`` batches for the sketches, each packed into one row per bucket.

    If ``probes`` is set, the lines search for an earlier match; otherwise they are only indexed. A
    line goes to one partition of a split posting list, or to all of them with ``to_all_parts``.
    """
    words, prefix_lengths = unpack_prefix_words(sketches["prefix"])
    row_idx, position = expand_run_indices(prefix_lengths)
    if only_cells is not None:
        is_selected = only_cells.value[cell_index(words)]
        words = words[is_selected]
        row_idx = row_idx[is_selected]
        position = position[is_selected]
    columns = {name: sketches[name].to_numpy() for name in (*LINE_KEY_COLUMNS, "size")}
    sizes = columns["size"][row_idx].astype(np.int64)
    max_match_sizes = _max_match_size(sizes, position, percent)
    partition_counts = partitioning.parts.value[cell_index(words)].astype(np.int64)
    salts = mix64(columns["doc_key"].view(np.uint64)).view(np.int64) + columns["line"]
    bitmaps, bitmap_offsets = to_byte_buffer(sketches["bitmap"])

    # Two lines are compared at the bitmap width of the longer one.
    min_width = _bitmap_width(sizes)
    max_width = _bitmap_width(np.maximum(sizes, max_match_sizes))
    for width in _BITMAP_WIDTHS.tolist():
        eligible_idx = np.flatnonzero((min_width <= width) & (width <= max_width))
        replica_counts = (
            partition_counts[eligible_idx]
            if to_all_parts
            else np.ones(len(eligible_idx), np.int64)
        )
        for chunk in slice_by_weight(replica_counts, _POSTINGS_PER_BATCH // width):
            word_idx, replica = expand_run_indices(replica_counts[chunk])
            word_idx = eligible_idx[chunk][word_idx]
            partition = (
                salts[row_idx[word_idx]] % partition_counts[word_idx] + replica
            ) % partition_counts[word_idx]
            postings = np.empty(len(word_idx), _posting_dtype(width))
            for name, values in columns.items():
                postings[name] = values[row_idx[word_idx]]
            postings["list"] = (
                mix64(((partition << 32) + words[word_idx]).view(np.uint64)) >> 32
            )
            postings["reach"], postings["probes"] = max_match_sizes[word_idx], probes
            postings["bitmap"] = _fold_bitmaps(bitmaps, bitmap_offsets, width).take(
                row_idx[word_idx], axis=0
            )
            yield _pack_by_bucket(postings, partitioning.buckets, width)


def find_candidates(bucket: pa.Table, percent: int, exhaustive: bool) -> pa.Table:
    """Return a bucket's (probe, earlier line) pairs that pass all filters, as ``CANDIDATE_SCHEMA``.

    Unless ``exhaustive`` is set, each posting stops at its first candidate.
    """
    tables = []
    for width in bucket["width"].unique().to_pylist():
        packed, _ = to_byte_buffer(
            bucket["postings"].filter(pc.equal(bucket["width"], width))
        )
        postings = packed.view(_posting_dtype(width))
        later_idx, earlier_idx = _find_candidate_indices(postings, percent, exhaustive)
        columns = [
            postings[name][indices]
            for indices in (later_idx, earlier_idx)
            for name in LINE_KEY_COLUMNS
        ]
        tables.append(pa.table(columns, [*LINE_KEY_COLUMNS, *EARLIER_LINE_KEY_COLUMNS]))
    return pa.concat_tables(tables)


def _find_candidate_indices(
    postings: np.ndarray, percent: int, exhaustive: bool
) -> np.ndarray:
    """Return the later and earlier posting index of each candidate pair, as a 2 x N array."""
    line_order = np.lexsort([postings[name] for name in reversed(LINE_KEY_COLUMNS)])
    line_rank = np.cumsum(
        run_start_mask(*(postings[name][line_order] for name in LINE_KEY_COLUMNS)),
        dtype=np.int32,
    )
    keys = ((postings["list"].astype(np.int64) << 31) + postings["size"])[line_order]
    key_order = np.argsort(keys, kind="stable")
    order = line_order[key_order]
    keys = keys[key_order]
    line_rank = line_rank[key_order]
    sizes, max_match_sizes, bitmaps = (
        postings[name][order] for name in ("size", "reach", "bitmap")
    )
    sizes = sizes.astype(np.int64)

    # Posting lists are sorted by size, so a probe's length and position filters leave one range.
    cursor = np.searchsorted(keys, keys - sizes + _min_match_size(sizes, percent))
    stop = np.searchsorted(keys, keys - sizes + max_match_sizes, "right")
    active = np.flatnonzero(postings["probes"][order])
    step = 32
    pair_chunks = [np.empty((2, 0), np.int64)]
    while len(active := active[cursor[active] < stop[active]]):
        counts = np.minimum(stop[active] - cursor[active], step)
        for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
            probes, repeats = active[chunk], counts[chunk]
            probe_idx = np.repeat(probes, repeats)
            target_idx = np.repeat(
                cursor[probes] - counts_to_offsets(repeats)[:-1], repeats
            )
            target_idx += np.arange(len(target_idx))
            valid_idx = np.flatnonzero(
                (line_rank[target_idx] < line_rank[probe_idx])
                & (max_match_sizes[target_idx] >= sizes[probe_idx])
            )
            probe_idx = probe_idx[valid_idx]
            target_idx = target_idx[valid_idx]
            differing_bits = bitmaps.take(probe_idx, axis=0) ^ bitmaps.take(
                target_idx, axis=0
            )
            hamming_distance = sum(
                np.bitwise_count(differing_bits).T, np.zeros(len(probe_idx), np.int32)
            )
            is_candidate = (100 + percent) * hamming_distance <= (100 - percent) * (
                sizes[probe_idx] + sizes[target_idx]
            )
            pairs = np.stack([probe_idx[is_candidate], target_idx[is_candidate]])
            if not exhaustive:
                pairs = pairs[:, run_start_mask(pairs[0])]
                stop[pairs[0]] = 0
            pair_chunks.append(pairs)
        cursor[active] += counts
        step *= 4
    return order[np.concatenate(pair_chunks, axis=1)]


def _min_match_size(sizes: np.ndarray, percent: int) -> np.ndarray:
    return (sizes * percent + 99) // 100


def _max_match_size(
    sizes: np.ndarray, position: np.ndarray | int, percent: int
) -> np.ndarray:
    """Return the maximum size of a matching line, given the ``position`` of the first shared word.

    The overlap must be at least ``t / (1 + t)`` of the two lines' combined size, and only
    ``size - position`` words remain to supply it.
    """
    return (sizes - position) * (100 + percent) // percent - sizes


def _bitmap_width(sizes: np.ndarray) -> np.ndarray:
    return _BITMAP_WIDTHS[np.searchsorted(64 * _BITMAP_WIDTHS[:-1], sizes)]


def _fold_bitmaps(bitmaps: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold each line's bitmap to ``width``. Only valid for bitmaps at least that wide."""
    row_idx, position = expand_run_indices(np.diff(offsets) // 8)
    folded = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.bitwise_xor.at(
        folded, row_idx * width + position % width, bitmaps.view(np.uint64)
    )
    return folded.reshape(-1, width)


def _posting_dtype(width: int) -> np.dtype:
    fields = {
        "doc_key": "i8",
        "text_key": "i4",
        "line": "i4",
        "list": "u4",
        "size": "i4",
    }
    return np.dtype(
        [*fields.items(), ("reach", "i4"), ("probes", "?"), ("bitmap", "u8", (width,))]
    )


def _pack_by_bucket(
    postings: np.ndarray, num_buckets: int, width: int
) -> pa.RecordBatch:
    bucket_ids = (postings["list"] % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "width": np.full(len(starts), width),
            "postings": to_binary_array(
                postings.take(order), np.append(starts, len(order))
            ),
        }
    )

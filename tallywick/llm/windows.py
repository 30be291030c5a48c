"""Anchor selection and duplicate detection for sliding byte windows within a task.

A window is a fixed-length substring starting at any byte. Its anchor is its minimizer, the short
n-gram inside it with the smallest hash, so equal windows have the same anchor at the same offset.
Adjacent windows usually share an anchor and form a run. The bytes a run covers are its fragment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallywick.llm.arrays import to_byte_buffer, run_start_mask
from tallywick.llm.fingerprints import GOLDEN_RATIO_64
from tallywick.llm.suffix_sort import sort_suffixes

_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchoredRuns(NamedTuple):
    """Runs of windows starting in ``[start, end)`` of text ``doc`` that share an ``anchor``."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> AnchoredRuns:
    """Find the runs of the texts concatenated in ``data``. Positions are relative to each text."""
    tiles = [np.empty((3, 0), np.int64)]
    for tile_start in range(0, len(data) - window + 1, _TILE_SIZE):
        anchors, hashes = _find_anchors(
            data[tile_start : tile_start + _TILE_SIZE + window - 1], window
        )
        starts = np.flatnonzero(run_start_mask(anchors))
        anchors = anchors[starts]
        tiles.append(
            np.stack(
                [
                    tile_start + starts,
                    tile_start + anchors,
                    hashes[anchors].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(tiles, axis=1)
    start, anchor, fingerprint = runs[:, run_start_mask(runs[1])]

    doc = np.searchsorted(offsets, anchor, "right") - 1
    end = (
        np.minimum(np.append(start, len(data))[1:], offsets[doc + 1] - window + 1)
        - offsets[doc]
    )
    start = np.maximum(start - offsets[doc], 0)
    columns = (doc, start, end, anchor - offsets[doc], fingerprint)
    return AnchoredRuns(*(column[start < end] for column in columns))


def find_repeated_windows(
    fragments: pa.Array,
    anchor_offsets: np.ndarray,
    group_sizes: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's ``[start, end)`` range spanning the windows found in other fragments.

    Only fragments in the same group are compared, aligned at their anchors, which are
    ``anchor_offsets`` bytes from their starts. A fragment with no matches gets an empty range.

    Both the suffixes starting at the anchors and the reversed text before the anchors are sorted.
    Two windows that start ``lookback`` bytes before their anchors are equal if and only if their
    longest common prefix (LCP) is at least ``window - lookback`` bytes forward and ``lookback``
    bytes backward.
    """
    data, offsets = to_byte_buffer(fragments)
    lengths = np.diff(offsets)
    anchors = offsets[:-1] + anchor_offsets
    window_counts = lengths - window + 1
    forward = sort_suffixes(
        _build_suffix_matrix(data, anchors, lengths - anchor_offsets), group_sizes
    )
    backward = sort_suffixes(
        _build_suffix_matrix(data[::-1], len(data) - anchors, anchor_offsets),
        group_sizes,
    )

    def rank_prefixes(
        order: np.ndarray, lcp_array: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(lcp_array < prefix_length)
        return ranks

    repeat_start, repeat_end = np.zeros((2, len(anchor_offsets)), np.int64)
    for lookback in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (lookback <= anchor_offsets) & (anchor_offsets - lookback < window_counts)
        )
        window_keys = (
            rank_prefixes(*forward, window - lookback) << 32
        ) + rank_prefixes(*backward, lookback)
        _, inverse, key_counts = np.unique(
            window_keys[rows], return_inverse=True, return_counts=True
        )
        rows = rows[key_counts[inverse] > 1]
        repeat_start[rows] = anchor_offsets[rows] - lookback
        repeat_end[rows] = np.maximum(repeat_end[rows], repeat_start[rows] + 1)
    return repeat_start, repeat_end


def _find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the hashes of all n-grams."""
    hashes = (data + np.uint64(1)) * GOLDEN_RATIO_64
    ngram_length = 1
    while 6 * ngram_length <= window:
        left = hashes[:-ngram_length]
        hashes = ((left ^ (left >> 29)) + hashes[ngram_length:]) * GOLDEN_RATIO_64
        ngram_length *= 2
    sliding_min = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window - ngram_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered = covered + step
    return (sliding_min & _POSITION_MASK).view(np.int64), hashes


def _build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build one row per suffix, adding one to each byte so that zero can mark the end."""
    width = lengths.max() + 1
    symbols = np.append(data + np.uint16(1), np.zeros(width, np.uint16))
    return sliding_window_view(symbols, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )

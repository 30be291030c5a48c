"""Suffix sorting based on prefix hash comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial
prefix hashes, and the next symbol determines their order. A comparison therefore takes a
logarithmic number of steps, regardless of the LCP length. The merge sort vectorizes each step's
comparisons across many groups of suffixes. The result is verified against the actual symbols, and
the sort is retried with another base after a hash collision.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from tallywick.llm.arrays import counts_to_offsets, expand_run_indices

HASH_MODULUS = (1 << 31) - 1
HASH_BASES = range(1_000_003, HASH_MODULUS, 7_368_787)


def sort_suffixes(
    symbols: np.ndarray, group_sizes: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows within each group and return the suffix array and LCP array.

    Each row of ``symbols`` is a suffix, padded with at least one zero. Groups are contiguous. Each
    LCP entry is the length of the prefix shared with the previous row in sorted order, or -1 for
    the first row of a group.
    """
    _, position = expand_run_indices(group_sizes)
    non_first_rows = np.flatnonzero(position)
    for base in bases:
        hashes = _prefix_hashes(symbols, base)
        order = _mergesort(symbols, hashes, group_sizes)
        prev_rows = order[non_first_rows - 1]
        next_rows = order[non_first_rows]
        lcp = _common_prefix_lengths(hashes, prev_rows, next_rows)
        if _is_valid_suffix_order(symbols, prev_rows, next_rows, lcp):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_rows] = lcp
            return order, lcp_array
    raise ArithmeticError("The prefix hashes collided under every base.")


def _prefix_hashes(symbols: np.ndarray, base: int) -> np.ndarray:
    """Return a matrix whose column ``n`` holds the hash of each row's first ``n`` symbols."""
    hashes = np.zeros(symbols.shape, np.uint32)
    running_hash = np.zeros(len(symbols), np.uint64)
    for column in range(1, symbols.shape[1]):
        running_hash = (running_hash * base + symbols[:, column - 1]) % HASH_MODULUS
        hashes[:, column] = running_hash
    return hashes


def _common_prefix_lengths(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    max_length = hashes.shape[1] - 1
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(max_length.bit_length())):
        candidate = np.minimum(lcp + (1 << bit), max_length)
        lcp = np.where(
            hashes[left, candidate] == hashes[right, candidate], candidate, lcp
        )
    return lcp


def _mergesort(
    symbols: np.ndarray, hashes: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Merge sort each group bottom-up, ranking each row in its sibling run by binary search."""
    group, position = expand_run_indices(group_sizes)
    offsets = counts_to_offsets(group_sizes)
    group_start = offsets[group]
    group_end = offsets[group + 1]
    order, width = np.arange(len(symbols)), 1
    while width < group_sizes.max(initial=0):
        run = position // width
        sibling_start = np.minimum(group_start + (run ^ 1) * width, group_end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, group_end)
        while len(active_rows := np.flatnonzero(low < high)):
            middle = (low[active_rows] + high[active_rows]) // 2
            current, other = order[active_rows], order[middle]
            lcp = _common_prefix_lengths(hashes, current, other)
            # Keep the sort stable: on ties, rows from the left run come first.
            precedes = symbols[other, lcp] < symbols[current, lcp] + (
                run[active_rows] & 1
            )
            low[active_rows[precedes]] = middle[precedes] + 1
            high[active_rows[~precedes]] = middle[~precedes]
        targets = (
            group_start + (run & ~1) * width + position % width + low - sibling_start
        )
        # A hash collision can give two rows the same target. Sorting by target preserves both.
        order = order[np.argsort(targets, kind="stable")]
        width = 2 * width
    return order


def _is_valid_suffix_order(
    symbols: np.ndarray, prev_rows: np.ndarray, next_rows: np.ndarray, lcp: np.ndarray
) -> bool:
    differs = symbols[prev_rows] != symbols[next_rows]
    differs[:, -1] = True
    in_order = symbols[prev_rows, lcp] <= symbols[next_rows, lcp]
    return bool((differs.argmax(axis=1) == lcp).all() and in_order.all())

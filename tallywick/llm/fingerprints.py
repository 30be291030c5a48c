"""64-bit fingerprints of the words, shingles and sets in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallywick.llm.arrays import to_byte_buffer, run_start_mask, expand_run_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

SET_DIGEST_COLUMNS = ["digest_a", "digest_b"]
SET_DIGEST_SCHEMA = "digest_a long, digest_b long"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in order, and each text's offsets."""
    data, offsets = to_byte_buffer(texts)
    starts, lengths = _word_spans(data, offsets)
    lowercased = np.append(
        data | ((data - ord("A") < 26).view(np.uint8) * 32), np.zeros(8, np.uint8)
    )
    uint64_windows = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))

    def hash_chunk(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(
            mix64(uint64_windows[positions] << unused_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = expand_run_indices((lengths[long_words] - 1) // 8)
    word_idx = long_words[word_idx]
    byte_offset = 8 * chunk_idx + 8
    np.add.at(
        hashes,
        word_idx,
        hash_chunk(starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset),
    )
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, and their offsets.

    A text with fewer than ``shingle_size`` words has one shingle, and one without words has none.
    """
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text's shingle does not extend into the next one.
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size), 0)
    window_hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(window_hashes)]
        )

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    text_idx, position = expand_run_indices(counts)
    shingles = mix64(
        window_hashes[offsets[text_idx] + text_idx * shingle_size + position]
    )
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    is_distinct = run_start_mask(text_idx, shingles)
    return shingles[is_distinct], np.searchsorted(
        text_idx[is_distinct], np.arange(len(offsets))
    )


def set_digests(members: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Compute an order-independent 128-bit digest of each set, as ``SET_DIGEST_COLUMNS``."""
    digests = {}
    for name, values in zip(SET_DIGEST_COLUMNS, (members, mix64(members))):
        prefix_sums = np.append(np.uint64(0), np.cumsum(values))
        digests[name] = np.diff(prefix_sums[offsets]).view(np.int64)
    return digests


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every run of non-whitespace bytes within a single text."""
    is_word_byte = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

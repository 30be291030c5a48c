"""Executor-side steps of byte-level BPE: pre-tokenization and per-word pair merging."""

from __future__ import annotations

import sys
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex

from tallywick.llm.arrays import to_binary_array, to_byte_buffer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OTHER, _LETTER, _NUMBER, _SPACE, _BORDER = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def build_character_classes() -> np.ndarray:
    """Build a table of character classes by code point, with a final sentinel for text boundaries."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.append(
        np.full(len(all_chars), _OTHER, np.uint8), np.uint8(_BORDER)
    )
    for pattern, char_class in (
        (r"\p{L}+", _LETTER),
        (r"\p{N}+", _NUMBER),
        (r"\s+", _SPACE),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def split_words(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches in order, and each text's offsets into them.

    The pattern splits wherever the character class changes, with exceptions for whitespace and
    contractions. Vectorizing those rules is many times faster than running the regex.
    """
    data, offsets = to_byte_buffer(texts)
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    boundaries = np.searchsorted(byte_offsets, offsets)
    code_points = np.insert(code_points, boundaries, len(char_classes) - 1)
    byte_offsets = np.insert(byte_offsets, boundaries, 0)
    class_ids = char_classes[code_points]

    is_word_start = np.append(False, class_ids[1:] != class_ids[:-1])
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    before_word = np.flatnonzero((class_ids[:-1] == _SPACE) & (class_ids[1:] < _SPACE))
    is_word_start[before_word] = True
    is_word_start[before_word + 1] = code_points[before_word] != ord(" ")

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for i, letter in enumerate(suffix, 1):
            positions = positions[code_points[positions + i] == ord(letter)]
        is_word_start[positions + 1] = False
        is_word_start[positions + 1 + len(suffix)] = True

    word_starts = byte_offsets[is_word_start & (class_ids != _BORDER)]
    return to_binary_array(data, np.append(word_starts, len(data))), np.searchsorted(
        word_starts, offsets
    )


def bpe_encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word to token ids by merging adjacent pairs in rank order, leftmost first on ties.

    Candidate merges are kept in a heap, so even a million-byte word takes only seconds.
    """
    if word in ranks:
        return [ranks[word]]
    n_bytes, merge_heap = len(word), []
    # Doubly linked list of tokens by start byte: each token's end and its predecessor's start.
    token_end = list(range(1, n_bytes + 1))
    prev_start = list(range(-1, n_bytes))

    def push_candidate(start: int, middle: int) -> None:
        rank = ranks.get(word[start : token_end[middle]])
        if rank is not None:
            heappush(merge_heap, (rank, start, middle, token_end[middle]))

    for start in range(n_bytes - 1):
        push_candidate(start, start + 1)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if token_end[start] == middle and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            if start > 0:
                push_candidate(prev_start[start], start)
            if end < n_bytes:
                push_candidate(start, end)
    return [
        ranks[word[start : token_end[start]]]
        for start in range(n_bytes)
        if token_end[start]
    ]

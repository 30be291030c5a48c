"""Test substring deduplication against a brute-force sliding-window reference."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tallywick.llm import queries
from tallywick.llm.substring_dedup import remove_repeated_substrings
from tallywick.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.checking import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
)


def reference_substring_dedup(rows, window=200):
    def iter_windows(raw):
        return (raw[start : start + window] for start in range(len(raw) - window + 1))

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(substring for _, raw in texts for substring in iter_windows(raw))
    for doc_id, raw in texts:
        duplicate_mask = bytearray(len(raw))
        for start, substring in enumerate(iter_windows(raw)):
            if counts[substring] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(raw), spans, bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )


def collect_duplicate_spans(docs, *dedup_args):
    rows = remove_repeated_substrings(docs, *dedup_args).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ]


def test_sample_data_matches_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(
            read_document_texts(sample_dir)
        )
    ]
    assert_rows_equal(queries.deduplicated_substrings(spark, sample_dir), expected)


@pytest.mark.parametrize("group_fragments", [2, 1000])
def test_shared_passages_edits_overlaps_and_edge_cases_match_reference(
    spark, group_fragments
):
    ascii_text = generate_text(1, 200).replace("é", "")
    texts = [
        f"{generate_text(seed, seed)} {generate_text(0, 70)} {generate_text(99 - seed, 9)}"
        for seed in range(20, 50)
    ]
    texts += [
        replace_random_words(generate_text(2, 300), seed, 6) for seed in range(12)
    ]
    texts += [
        f"<{ascii_text[:199]}>",
        f"[{ascii_text[:199]}]",
        f"<{ascii_text[300:500]}>",
        ascii_text[300:500],
    ]
    texts += [
        "y" * 200,
        "z" * 201,
        "abc" * 67,
        "def" * 68,
        ascii_text[600:700],
        ascii_text[700:800],
    ]
    rows = [*enumerate(texts, 100), (99, ascii_text[600:800]), *EDGE_CASE_ROWS]
    assert_rows_equal(
        collect_duplicate_spans(documents(spark, rows), 200, group_fragments),
        reference_substring_dedup(rows),
    )


@pytest.mark.parametrize(
    "window, group_fragments", [(1, 3), (13, 1000), (14, 3), (40, 3)]
)
def test_binary_alphabet_with_frequent_anchor_matches(spark, window, group_fragments):
    rng = random.Random(window)
    weights = [1, 9] if window > 20 else [1, 1]
    rows = [
        (n, "".join(rng.choices("ab", weights, k=rng.randrange(90)))) for n in range(60)
    ]
    actual = collect_duplicate_spans(documents(spark, rows), window, group_fragments)
    assert_rows_equal(actual, reference_substring_dedup(rows, window))


def test_empty_input_returns_no_rows(no_docs):
    assert collect_duplicate_spans(no_docs) == []


@pytest.mark.parametrize("bases", [HASH_BASES, [0, 1, *HASH_BASES[:1]]])
def test_suffix_sort_recovers_from_hash_collisions(bases):
    symbols = np.pad(
        np.random.default_rng(0).integers(1, 3, (300, 12)), ((0, 0), (0, 1))
    )
    order, lcp_lengths = sort_suffixes(
        symbols.astype(np.uint16), np.array([1, 2, 97, 200]), bases
    )
    rows = symbols.tolist()
    actual = symbols[order].tolist()
    assert actual == rows[:1] + sorted(rows[1:3]) + sorted(rows[3:100]) + sorted(
        rows[100:]
    )
    for index, lcp_length in enumerate(lcp_lengths):
        expected_length = len(
            os.path.commonprefix([actual[index - 1][:-1], actual[index][:-1]])
        )
        assert lcp_length == (-1 if index in (0, 1, 3, 100) else expected_length)


def test_unresolved_hash_collision_raises():
    symbols = np.array([[1, 2, 3, 0], [2, 1, 3, 0]], np.uint16)
    with pytest.raises(ArithmeticError):
        sort_suffixes(symbols, np.array([2]), bases=[1])

"""Tests for line deduplication against a brute-force comparison with all preceding lines."""

import random

import pytest

from tallywick.llm import queries
from tallywick.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from tests.checking import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
    split_words,
)


def reference_line_dedup(rows, percent=80):
    seen_by_size = {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(split_words(line))
            candidate_sizes = range(
                len(words) * percent // 100, len(words) * 100 // percent + 1
            )
            if words and any(
                (100 + percent) * len(words & other_words)
                >= percent * (len(words) + size)
                for size in candidate_sizes
                for other_words in seen_by_size.get(size, ())
            ):
                removed.append(index)
            seen_by_size.setdefault(len(words), set()).add(words)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        yield doc_id, len(lines), removed, "\n".join(remaining_lines)


def test_sample_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, n_lines, len(removed), ",".join(map(str, removed)), text)
        for doc_id, n_lines, removed, text in reference_line_dedup(
            read_document_texts(sample_dir)
        )
    ]
    assert_rows_equal(queries.deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "percent, list_postings", [(80, 20_000), (80, 5), (40, 30), (100, 5)]
)
def test_candidate_filters_preserve_all_matches(spark, percent, list_postings):
    rng = random.Random(percent)
    lines = [
        generate_text(seed, rng.randrange(12), vocabulary=14) for seed in range(400)
    ]
    for size in 9, 30, 60, 66, 130, 250, 2200:
        for seed in range(40 if size < 1000 else 6):
            truncated = generate_text(size, size - rng.randrange(size // 5))
            lines.append(
                replace_random_words(truncated, seed + size, rng.randrange(size // 5))
            )
    rng.shuffle(lines)
    rows = [(doc_id - 50, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    result = find_duplicate_lines(documents(spark, rows), percent, list_postings)
    assert_rows_equal(result, reference_line_dedup(rows, percent))


def test_keeps_edge_case_rows_unless_all_words_are_removed(spark, no_docs):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (20, "a b c d e\n\nA B C D\n \nwords two two\nend\n")]
    )
    deduplicated_df = remove_duplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    duplicates = [(None, generate_text(5, 60)), (2**63 - 1, "two words")]
    expected = [row for row in EDGE_CASE_ROWS if row not in duplicates] + [
        (20, "a b c d e\n\n \nend\n")
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert_rows_equal(find_duplicate_lines(no_docs), [])
    assert_rows_equal(
        find_duplicate_lines(documents(spark, [(1, None)])), [(1, 1, [], "")]
    )

"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallywick.llm import queries, queries_sql
from tallywick.llm.components import connected_components
from tallywick.llm.near_dedup import (
    MinMaxHashConfig,
    drop_near_duplicates,
    min_max_signatures,
    find_near_duplicates,
    filter_linkable_members,
)
from tests.builders import make_df
from tests.checking import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    fetch_sql_rows,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_near_dedup(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(queries_sql.NEAR_COPIES, sample_dir)
    assert_rows_equal(queries.near_copies(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "block_places, rule_out", [(2, False), (2, True), (250, False)]
)
def test_handles_transitive_matches_singletons_and_threshold_boundary(
    spark, block_places, rule_out
):
    texts = [
        replace_random_words(generate_text(1, 120), seed, seed % 5)
        for seed in range(90)
    ]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 1000 + step, 2))
    # The first pair has Jaccard similarity 3/4 (at the threshold), the second 5/7 (below it).
    texts += [
        generate_text(2, 8),
        generate_text(2, 7),
        generate_text(3, 11),
        generate_text(3, 9),
        "a b",
        "A\tB",
        "a b c",
        "b a",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    config = MinMaxHashConfig(block_places=block_places, rule_out_passages=rule_out)
    result = find_near_duplicates(documents(spark, rows), config)
    assert_rows_equal(result.select(*RESULT_COLUMNS), reference_near_dedup(rows))


def test_prunes_candidates_that_only_share_a_passage(spark):
    # The shared passage has 96 shingles, so texts with 10 and 22 unique ones are exactly 75% similar.
    suffix_lengths = [10, 22, 23, *range(24, 60)]
    rows = [
        (n, n, f"{generate_text(-0.5, 100)} {generate_text(n, length)}")
        for n, length in enumerate(suffix_lengths)
    ]
    # Overlap with a near-duplicate that is already in the same component does not count.
    rows += [(100 + n, n, f"{text} more{n}") for n, _, text in rows[2:]]
    member_rows = [
        (0, node, len(get_shingles(text)), root) for node, root, text in rows
    ]
    members_df = make_df(
        spark, "pivot long, node long, n_shingles long, root long", member_rows
    )
    texts_df = make_df(
        spark, "node long, text string", [(node, text) for node, _, text in rows]
    )
    assert_rows_equal(
        filter_linkable_members(members_df, texts_df, MinMaxHashConfig()),
        member_rows[:2],
    )


def test_keeps_one_row_per_component_for_edge_cases(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = {(None, generate_text(5, 60)), (2**63 - 1, "two words")}
    expected = [(*row, "kept") for row in set(EDGE_CASE_ROWS) - duplicates]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "kept"), expected)
    assert_rows_equal(find_near_duplicates(no_docs), [])


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (4000, 8), np.uint64)
    left, right = (
        min_max_signatures(subset.ravel(), np.arange(4001) * 6, 64)
        for subset in (shingle_hashes[:, :6], shingle_hashes[:, 2:])
    )
    matches = left == right
    assert [matches[:64].mean(), matches[64:].mean()] == pytest.approx(
        [0.5, 0.5], abs=0.005
    )
    assert matches.mean(axis=0).var() < 0.95 * 0.25 / 128


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    paths = nodes[:40], nodes[40:]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "node long, root long", edges)), expected
    )

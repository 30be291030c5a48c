"""Test that pivot-based pruning returns the same results as brute-force vector search."""

import math

import numpy as np

from tallywick.llm import queries, queries_sql, vector_search
from tests.builders import make_df
from tests.checking import assert_rows_equal
from tests.llm.samples import fetch_sql_rows


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (
                -sum(int(a) * int(b) for a, b in zip(vectors[query_id], vector)),
                candidate_id,
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, candidate_id, -score


def run_vector_search(spark, rows, k, **options):
    embeddings = make_df(spark, "vec_id long, embedding array<double>", rows)
    vectors = vector_search.quantize(
        embeddings.selectExpr("*", "1 vector", "2 distances", "3 row")
    )
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, k, **options
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(queries_sql.NEAREST_EMBEDDINGS, sample_dir)
    assert_rows_equal(queries.nearest_embeddings(spark, sample_dir), expected)


def test_handles_ties_and_duplicates_across_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(0).integers(-2, 3, (300, 3))))
    rows = [(vec_id, (vector / 256).tolist()) for vec_id, vector in vectors.items()]
    actual = run_vector_search(spark, rows, 5, query_block=16, candidate_block=50)
    assert_rows_equal(actual, reference_top_k(vectors, range(0, 300, 5), 5))


def test_handles_edge_case_vectors(spark):
    valid_embeddings = {
        0: [1.0, -0.001],
        1: [2.0],
        2: [],
        3: [1.0, 1.0, 1.0],
        4: [2.0**45, 0.0],
    }
    invalid_rows = [
        (5, None),
        (10, [1.0, None]),
        (15, [math.nan]),
        (20, [math.inf]),
        (None, [9.0]),
    ]
    rows = [*valid_embeddings.items(), (1, [2.0]), (3, [7.0]), *invalid_rows]
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in valid_embeddings.items()
    }
    assert_rows_equal(
        run_vector_search(spark, rows, 5), reference_top_k(vectors, [0], 5)
    )
    assert_rows_equal(
        run_vector_search(spark, [(0, [1e30]), (1, [1e30])], 5), [(0, 1, 1, 2**63 - 1)]
    )
    assert_rows_equal(run_vector_search(spark, [], 5), [])


def test_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (40, 16))
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-5, 6, (4000, 16))
    distances = vector_search.pivot_distances(
        vectors, vector_search.choose_pivots(vectors, 32)
    )
    candidate_block = vector_search.VectorBlock(np.arange(4000), vectors, distances)
    query_block = vector_search.VectorBlock(
        *(column[::200] for column in candidate_block)
    )
    actual, n_scored = vector_search.search_block(query_block, candidate_block, 5)
    expected = reference_top_k(dict(enumerate(vectors)), range(0, 4000, 200), 5)
    assert actual == [
        (query_id, candidate_id, score) for query_id, _, candidate_id, score in expected
    ]
    assert n_scored < 0.1 * 20 * 4000

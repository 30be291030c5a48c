"""Exact top-k inner product search with pivot-table pruning (Micó et al., 1994).

Each vector's distances to a shared set of pivots are computed once. By the triangle inequality, the
largest difference between two vectors' pivot distances is a lower bound on their distance. Since
``2 q·x = |q|² + |x|² - |q - x|²``, this gives an upper bound on their score. Candidates are scored
in descending order of their bounds, until no remaining bound reaches the k-th best score.

Pruning depends on the data: it skips most candidates when vectors are clustered, and almost none
when they are spread uniformly over many dimensions. The result is exact either way.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.execution import repartition_across_cores
from tallywick.llm.arrays import expand_run_indices
from tallywick.llm.lineage import checkpoint_and_release_shuffles

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 1024
CANDIDATE_BLOCK_SIZE = 8192
QUERY_BLOCK_SIZE = 512

_INT64_MAX = (1 << 63) - 1
# Bounds are widened by this fraction of the squared distances involved, well above rounding error.
_BOUND_TOLERANCE = 1e-9


class VectorBlock(NamedTuple):
    """A block of vectors with their ids and pivot distances, one row per vector."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component ``x`` mapped to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    quantized = valid_embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    return quantized.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    n_pivots: int = NUM_PIVOTS,
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id, rank, vec_id, score``.

    Both inputs come from ``quantize``. The candidate with the query's own id is excluded, and ties
    are broken by the smaller id. Shorter vectors are zero-padded, and scores are clamped to the
    range of a long. If either input is empty, the result is empty.

    Each pair of query and candidate blocks is searched in one task, which returns at most ``k``
    rows per query. Pivots are chosen from ``PIVOT_SAMPLE_SIZE`` sampled candidates and affect only
    performance.
    """
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE_SIZE).collect()
    sample = pa.array([row["vector"] for row in sample], pa.list_(pa.int64()))
    pivots = choose_pivots(_to_padded_matrix(sample), n_pivots)

    @F.arrow_udf("array<double>")
    def pivot_distances_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(pivot_distances(_to_padded_matrix(vectors), pivots)),
            pa.list_(pa.float64()),
        )

    queries, candidates = (
        checkpoint_and_release_shuffles(
            df.select(
                "vec_id", "vector", pivot_distances_udf("vector").alias("distances")
            )
        )
        for df in (queries, candidates)
    )
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))
    query_tiles = queries.select(
        "*",
        _hash_block_id(n_query_blocks).alias("row"),
        _explode_block_ids(n_candidate_blocks).alias("column"),
    )
    candidate_tiles = candidates.select(
        "*",
        _explode_block_ids(n_query_blocks).alias("row"),
        _hash_block_id(n_candidate_blocks).alias("column"),
    )
    query_tiles, candidate_tiles = (
        repartition_across_cores(df, "row", "column").groupBy("row", "column")
        for df in (query_tiles, candidate_tiles)
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(n_pivots, len(sample)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pivot table. Its first column (distance to the origin) is each vector's norm."""
    vectors, pivots = _pad_to_same_width(vectors.astype(float), pivots)
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> tuple[list[tuple], int]:
    """Return each query's top ``k`` ``(query_id, vec_id, score)`` and the count of scored pairs."""
    pivot_table = np.ascontiguousarray(candidates.distances.T)
    squared_norms = pivot_table[0] ** 2
    max_norm = pivot_table[0].max()
    tolerance = _BOUND_TOLERANCE * pivot_table.max(axis=0) ** 2
    matches, n_scored = [], 0
    for query_id, vector, distances in zip(*queries):
        distance_bounds = np.zeros(len(squared_norms))
        for candidate_distances, query_distance in zip(pivot_table, distances):
            np.maximum(
                distance_bounds,
                np.abs(candidate_distances - query_distance),
                out=distance_bounds,
            )
        score_bounds = (distances[0] ** 2 + squared_norms - distance_bounds**2) / 2
        score_bounds += tolerance + _BOUND_TOLERANCE * distances.max() ** 2
        pending = np.argsort(-score_bounds)
        pending = pending[candidates.ids[pending] != query_id]
        if distances[0] * max_norm > _INT64_MAX / 2:
            vector = vector.astype(object)

        ids, scores, batch_size = np.empty(0, np.int64), np.empty(0, np.int64), 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            products = np.clip(
                candidates.vectors[batch] @ vector, -_INT64_MAX, _INT64_MAX
            )
            ids = np.append(ids, candidates.ids[batch])
            ids, scores = _select_top_k(
                ids, np.append(scores, products.astype(np.int64)), k
            )
            pending = pending[score_bounds[pending] >= scores[-1]]
            n_scored = n_scored + len(batch)
            batch_size = 4 * batch_size
        matches += [(query_id, *pair) for pair in zip(ids, scores)]
    return matches, n_scored


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = []
    if len(queries) and len(candidates):
        matrices = _pad_to_same_width(
            _to_padded_matrix(queries["vector"]),
            _to_padded_matrix(candidates["vector"]),
        )
        blocks = [
            VectorBlock(
                table["vec_id"].to_numpy(),
                vectors,
                _to_padded_matrix(table["distances"]),
            )
            for table, vectors in zip((queries, candidates), matrices)
        ]
        matches, _ = search_block(*blocks, k)
    columns = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), values.dtype)
    matrix[expand_run_indices(lengths)] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

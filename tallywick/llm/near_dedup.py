"""Near-duplicate detection by min-max hashing (Ji et al., 2013), verified on full shingle sets.

1. Compute LSH bands for every document and collapse identical shingle sets into one node.
2. Use the smallest node in each shared band as its pivot. Nodes with the same pivot form a
   neighbourhood, so two nodes that share a band always share a neighbourhood.
3. Hash-partition neighbourhoods into blocks of bounded size, replicating the pivot to each. A task
   compares the sets in a block and emits one edge per connected node rather than every pair.
4. This connects a large cluster of near duplicates in linear time. Only minority members, those
   still outside their neighbourhood's largest component, are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import broadcast_if_small
from tallywick.llm.arrays import split_text_batches
from tallywick.llm.components import connected_components, with_roots
from tallywick.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    to_keyed_rows,
)
from tallywick.llm.fingerprints import (
    GOLDEN_RATIO_64,
    SET_DIGEST_COLUMNS,
    SET_DIGEST_SCHEMA,
    mix64,
    set_digests,
    shingle_sets,
)
from tallywick.llm.lineage import checkpoint_and_release_shuffles

_SIGNATURE_SCHEMA = f"{DOC_KEY_SCHEMA}, doc_id long, n_shingles long, {SET_DIGEST_SCHEMA}, bands array<long>"
# A document uses one slot in its block, plus one more per this many shingles.
_SHINGLES_PER_BLOCK_SLOT = 1000
# Second-pass blocks are this many times larger, to reduce replication of minority members.
_MINORITY_BLOCK_FACTOR = 4
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class MinMaxHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each permutation yields two hash values. The defaults give 32 bands of four, with a false
    negative rate of about five in a million at exactly 75 percent Jaccard similarity, and a hundred
    times lower at 80 percent.

    Set ``rule_out_passages`` if many thousands of texts share a long passage without being near
    duplicates. They all become minority members, which need a quadratic number of comparisons;
    ``filter_linkable_members`` prunes these at the cost of shuffling their shingles. The result is
    the same either way.
    """

    percent: int = 75
    shingle_words: int = 5
    permutations: int = 64
    band_size: int = 4
    block_places: int = 250
    rule_out_passages: bool = False

    def __post_init__(self) -> None:
        if self.permutations % self.band_size:
            raise ValueError("The band size must divide the number of permutations.")


def find_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Returns ``DOC_KEY_COLUMNS`` and ``doc_id, n_shingles, component_id, kept`` for every row. A
    component is identified by its smallest id, and that document is kept. Null, empty and blank
    texts never match. Null ids sort last, and duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows. Shingles are compared by 64-bit fingerprints.
    """
    texts = select_keyed_texts(docs)
    signatures = checkpoint_and_release_shuffles(
        texts.mapInArrow(partial(_compute_signatures, hashing), _SIGNATURE_SCHEMA)
    )
    nodes = checkpoint_and_release_shuffles(
        signatures.filter("n_shingles > 0")
        .groupBy(*SET_DIGEST_COLUMNS)
        .agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id", "n_shingles", "bands")).alias(
                "first"
            )
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            *SET_DIGEST_COLUMNS,
            "first.*",
        )
    )
    nodes_with_roots = checkpoint_and_release_shuffles(
        with_roots(nodes.drop("bands"), _build_components(texts, nodes, hashing))
    )
    canonical_docs = checkpoint_and_release_shuffles(
        nodes_with_roots.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("leader")
        )
    )
    canonical_by_digest = nodes_with_roots.join(canonical_docs, "root").select(
        *SET_DIGEST_COLUMNS, "leader"
    )

    current_doc = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    canonical_doc = F.coalesce("leader", current_doc)
    return signatures.join(canonical_by_digest, SET_DIGEST_COLUMNS, "left").select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        canonical_doc.eqNullSafe(current_doc).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving all input columns."""
    canonical_docs = find_near_duplicates(docs, hashing).filter("kept")
    return (
        to_keyed_rows(docs)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(canonical_docs, DOC_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return one signature column per set: its minimum under each permutation, then its maxima."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    seeds = mix64(
        np.arange(1, permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).view(np.uint32)
    signatures = np.zeros((2 * permutations, len(offsets) - 1), np.uint32)
    for index, (factor, mask) in enumerate(seeds.reshape(-1, 2)):
        permuted = (values ^ mask) * (factor | 1)
        signatures[index, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        signatures[permutations + index, non_empty] = np.maximum.reduceat(
            permuted, offsets[non_empty]
        )
    return signatures


def filter_linkable_members(
    members: DataFrame, node_texts: DataFrame, hashing: MinMaxHashConfig
) -> DataFrame:
    """Return the ``pivot, node, n_shingles, root`` rows that could match a neighbour with another root.

    Such a pair can only share shingles that occur in multiple components. Their count gives each
    node an upper bound, ``reach``, on the size of any set it can match. Texts that only share a
    passage fail this size filter and are never compared. The filter has no false negatives.
    """
    root_flags = members.groupBy("pivot").agg(
        (F.min("root") < F.max("root")).alias("differ")
    )
    multi_root_members = members.join(
        broadcast_if_small(root_flags.filter("differ")), "pivot", "left_semi"
    )
    texts = node_texts.join(
        multi_root_members.select("node", "root").distinct(), "node"
    )
    size = F.col("n_shingles")
    max_overlap = F.least("n_contested", size)
    candidates = checkpoint_and_release_shuffles(
        multi_root_members.join(
            broadcast_if_small(_count_cross_component_shingles(texts, hashing)), "root"
        )
        .filter(100 * max_overlap >= hashing.percent * size)
        .withColumn(
            "reach",
            F.floor(max_overlap * (100 + hashing.percent) / hashing.percent) - size,
        )
    )
    size_bounds = candidates.groupBy("pivot").agg(
        F.min(size).alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates_with_bounds = candidates.join(broadcast_if_small(size_bounds), "pivot")
    return candidates_with_bounds.filter(
        "smallest <= reach AND n_shingles <= farthest"
    ).select(*members.columns)


def _count_cross_component_shingles(
    texts: DataFrame, hashing: MinMaxHashConfig
) -> DataFrame:
    """Count each component's distinct shingles that also occur in another, as ``root, n_contested``.

    Subtracting the component's exclusive shingles from its total needs only aggregations, which
    avoids a join where a common shingle would be a hot key.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], hashing.shingle_words)
            roots = np.repeat(batch["root"].to_numpy(), np.diff(offsets))
            pairs = pa.table({"root": roots, "shingle": shingles.view(np.int64)})
            distinct_pairs = pairs.group_by(
                pairs.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_pairs.to_batches()

    component_shingles = texts.mapInArrow(
        explode_shingles, "root long, shingle long"
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), F.count("*").alias("n")
    )
    exclusive_deltas = shingle_counts.filter("n = 1").select(
        "root", F.lit(-1).alias("change")
    )
    deltas = component_shingles.select("root", F.lit(1).alias("change")).unionByName(
        exclusive_deltas
    )
    return deltas.groupBy("root").agg(F.sum("change").alias("n_contested"))


def _compute_signatures(
    hashing: MinMaxHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], hashing.shingle_words)
        signatures = min_max_signatures(shingles, offsets, hashing.permutations)
        # The minimum and maximum of a permutation fall in different bands, so a band's values are
        # independent.
        n_bands = len(signatures) // hashing.band_size
        bands = np.arange(n_bands, dtype=np.uint64)[:, None]
        for row in range(hashing.band_size):
            bands = mix64(
                bands * GOLDEN_RATIO_64 + signatures[row :: hashing.band_size]
            )
        band_offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_bands
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOC_KEY_COLUMNS, "doc_id")},
                "n_shingles": np.diff(offsets),
                **set_digests(shingles, offsets),
                "bands": pa.ListArray.from_arrays(
                    band_offsets, bands.T.ravel().view(np.int64)
                ),
            }
        )


def _build_components(
    texts: DataFrame, nodes: DataFrame, hashing: MinMaxHashConfig
) -> DataFrame:
    """Compute connected components over the verified edges between nodes that share a band."""
    members = checkpoint_and_release_shuffles(
        _assign_blocks(
            checkpoint_and_release_shuffles(_build_lsh_neighbourhoods(nodes)),
            "block",
            hashing.block_places,
        )
    )
    candidate_keys = broadcast_if_small(
        nodes.join(members, "node", "left_semi").select(*DOC_KEY_COLUMNS, "node")
    )
    node_texts = checkpoint_and_release_shuffles(
        texts.join(candidate_keys, DOC_KEY_COLUMNS)
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def find_edges(assignments: DataFrame, *group_columns: str) -> DataFrame:
        grouped = (
            assignments.select(*group_columns, "node")
            .join(node_texts, "node")
            .groupBy(*group_columns)
        )
        return grouped.applyInArrow(
            lambda group: _link_similar_nodes(hashing, group), "node long, root long"
        )

    replicated_pivots = members.filter("node = pivot").withColumn(
        "block", _explode_block_ids("block")
    )
    blocks = members.filter("node != pivot").unionByName(replicated_pivots)
    components = connected_components(find_edges(blocks, "pivot", "block"))

    multi_block_members = members.filter("n_blocks > 1 AND node != pivot")
    if multi_block_members.isEmpty():
        return components
    if hashing.rule_out_passages:
        members_with_roots = checkpoint_and_release_shuffles(
            with_roots(multi_block_members, components)
        )
        multi_block_members = checkpoint_and_release_shuffles(
            filter_linkable_members(members_with_roots, node_texts, hashing)
        ).drop("root")
    block_capacity = _MINORITY_BLOCK_FACTOR * hashing.block_places
    multi_block_members = _assign_blocks(
        multi_block_members.drop("n_blocks"), "block", block_capacity
    )
    minority_members = checkpoint_and_release_shuffles(
        _filter_minority_members(
            checkpoint_and_release_shuffles(with_roots(multi_block_members, components))
        )
    )
    if minority_members.isEmpty():
        return components
    minority_members = checkpoint_and_release_shuffles(
        _assign_blocks(minority_members, "stray_block", block_capacity)
    )
    minority_block_counts = broadcast_if_small(
        minority_members.select("pivot", "n_stray_blocks").distinct()
    )
    replicated_members = multi_block_members.join(
        minority_block_counts, "pivot"
    ).withColumn("stray_block", _explode_block_ids("stray_block"))
    replicated_minority = minority_members.withColumn(
        "block", _explode_block_ids("block")
    )
    cross_block_edges = find_edges(
        replicated_members.unionByName(replicated_minority),
        "pivot",
        "block",
        "stray_block",
    )
    return connected_components(components.unionByName(cross_block_edges))


def _build_lsh_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``pivot, node, n_shingles`` for every node that shares an LSH bucket with another."""
    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    bucket_stats = buckets.groupBy("band").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pivots = broadcast_if_small(bucket_stats.filter("n > 1").drop("n"))
    return buckets.join(pivots, "band").drop("band").distinct()


def _assign_blocks(
    members: DataFrame, block_column: str, block_capacity: int
) -> DataFrame:
    """Hash-partition each neighbourhood, adding ``<block_column>`` and the count ``n_<block_column>s``."""
    required_blocks = F.ceil(
        F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT) / block_capacity
    )
    block_counts = members.groupBy("pivot").agg(
        F.least(required_blocks, F.count("*")).alias(f"n_{block_column}s")
    )
    block_id = F.pmod(F.xxhash64("node", "pivot"), F.col(f"n_{block_column}s"))
    return members.join(broadcast_if_small(block_counts), "pivot").withColumn(
        block_column, block_id
    )


def _explode_block_ids(block_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"n_{block_column}s") - 1))


def _filter_minority_members(members: DataFrame) -> DataFrame:
    """Return the members whose ``root`` is not the most frequent in their neighbourhood."""
    component_sizes = members.groupBy("pivot", "root").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max_by("root", F.struct("count", "root")).alias("root")
    )
    return members.join(
        broadcast_if_small(largest_components), ["pivot", "root"], "left_anti"
    ).drop("root")


def _link_similar_nodes(hashing: MinMaxHashConfig, group: pa.Table) -> pa.Table:
    """Link each node to the smallest node of its component in the group's similarity graph."""
    nodes, row_indices = np.unique(group["node"].to_numpy(), return_index=True)
    batches = split_text_batches(group.take(row_indices).to_batches())
    shingle_batches = [
        shingle_sets(batch["text"], hashing.shingle_words) for batch in batches
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_batches])
    intersections = _pairwise_intersection_sizes(
        np.concatenate([shingles for shingles, _ in shingle_batches]), sizes
    )

    roots = np.full(len(nodes), -1)
    for root in range(len(nodes)):
        if roots[root] >= 0:
            continue
        roots[root], frontier = root, [root]
        while frontier:
            row = frontier.pop()
            is_similar = 100 * intersections[row] >= hashing.percent * (
                sizes[row] + sizes - intersections[row]
            )
            new_neighbours = np.flatnonzero(is_similar & (roots < 0))
            roots[new_neighbours] = root
            frontier.extend(new_neighbours)
    is_non_root = nodes[roots] < nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    _, column, shingle_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (shingle_counts > 1)[column]
    row = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    chunk, column = np.divmod(
        (np.cumsum(shingle_counts > 1) - 1)[column[is_shared]], _MATRIX_COLUMNS
    )

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for index in range(chunk.max(initial=-1) + 1):
        incidence = np.zeros((len(sizes), _MATRIX_COLUMNS), np.float32)
        incidence[row[chunk == index], column[chunk == index]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections

"""Corpus-wide removal of near-duplicate lines, using an exact set similarity join.

1. Count all words to order them by frequency.
2. Keep only the first line with each distinct word set, so exact duplicates never form pairs.
3. Index the remaining lines by their rarest words and prune pairs with ``line_filters``. Long
   posting lists are split into partitions. In the first pass a posting probes only its own
   partition and stops at its first candidate, which resolves a large cluster of near-duplicates
   in linear time.
4. Verify candidates against their actual words. Unmatched lines whose search was incomplete get a
   second, exhaustive pass over all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import broadcast_if_small, get_parallelism
from tallywick.llm.arrays import counts_to_offsets, split_text_batches
from tallywick.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    select_keyed_texts,
    to_keyed_rows,
    lower_ascii,
    from_keyed_rows,
)
from tallywick.llm.count_table import cell_index, count_fingerprints
from tallywick.llm.fingerprints import SET_DIGEST_COLUMNS, word_hashes
from tallywick.llm.line_filters import (
    CANDIDATE_SCHEMA,
    EARLIER_LINE_KEY_COLUMNS,
    LINE_KEY_COLUMNS,
    POSTINGS_SCHEMA,
    SKETCH_SCHEMA,
    PostingListPartitioning,
    find_candidates,
    emit_postings,
    unpack_prefix_words,
    sketch_lines,
)
from tallywick.llm.lineage import checkpoint_and_release_shuffles

MIN_JACCARD_PERCENT = 80
MAX_POSTINGS_PER_LIST = 20_000

_POSTINGS_PER_BUCKET = 200_000
# Small enough for a slice's word arrays to fit in the CPU cache.
_SLICE_BYTES = 256 << 10


def find_duplicate_lines(
    docs: DataFrame,
    percent: int = MIN_JACCARD_PERCENT,
    max_postings_per_list: int = MAX_POSTINGS_PER_LIST,
) -> DataFrame:
    """Return ``doc_id, n_lines, removed_lines, text`` for every row, with the deduplicated text.

    A line is removed if its set of ASCII-lowercased words has a Jaccard similarity of at least
    ``percent`` with that of any earlier line, even one that is itself removed. Lines are ordered by
    ``doc_id`` (nulls last), then by 0-based line number. Lines without words are always kept, and
    null text is treated as one empty line. Duplicate rows count as one document, and each gets its
    result. Other columns are ignored, and empty input returns no rows.
    """
    joined = select_keyed_texts(docs).join(
        _find_first_occurrences(docs, percent, max_postings_per_list),
        DOC_KEY_COLUMNS,
        "left",
    )
    return _strip_duplicate_lines(joined, F.col("text")).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
        F.col("remainder").alias("text"),
    )


def remove_duplicate_lines(
    docs: DataFrame, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Remove the lines flagged by ``find_duplicate_lines``, preserving all columns.

    Documents that lose all their words are dropped. Documents that had no words are left unchanged.
    """
    joined = to_keyed_rows(docs).join(
        _find_first_occurrences(docs, percent, MAX_POSTINGS_PER_LIST),
        DOC_KEY_COLUMNS,
        "left",
    )
    has_words = F.coalesce(F.col("row.text").rlike(WORD_PATTERN), F.lit(False))
    retained_docs = joined.filter(F.col("first_lines").isNotNull() | ~has_words)
    return from_keyed_rows(
        _strip_duplicate_lines(retained_docs, F.col("row.text")), F.col("remainder")
    )


def _strip_duplicate_lines(df: DataFrame, text: Column) -> DataFrame:
    """Add ``lines``, ``removed_lines`` and ``remainder``, given each row's ``first_lines``."""
    lines = F.col("lines")
    nonblank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(line.rlike(WORD_PATTERN), index))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "removed_lines"
    )
    return (
        df.withColumn("lines", F.split(text, "\n"))
        .withColumn(
            "removed_lines",
            F.array_except(nonblank_indices, F.coalesce("first_lines", F.array())),
        )
        .withColumn(
            "remainder",
            F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            ),
        )
    )


def _find_first_occurrences(
    docs: DataFrame, percent: int, max_postings_per_list: int
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``first_lines``, the indices of the lines to keep.

    Only lines that have words and no earlier match are listed.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent.")
    texts = select_keyed_texts(docs).drop("doc_id")
    sketches = checkpoint_and_release_shuffles(
        _sketch_distinct_word_sets(texts, percent)
    )
    duplicates = _find_near_duplicate_lines(
        texts, sketches, percent, max_postings_per_list
    )
    first_occurrences = (
        sketches.select(*LINE_KEY_COLUMNS)
        .join(duplicates, LINE_KEY_COLUMNS, "left_anti")
        .repartition(*DOC_KEY_COLUMNS)
    )
    return checkpoint_and_release_shuffles(
        first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list("line").alias("first_lines")
        )
    )


def _sketch_distinct_word_sets(texts: DataFrame, percent: int) -> DataFrame:
    """Return the sketch of the first line with each distinct word set."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            word_hashes(batch["text"])[0]
            for batch in split_text_batches(batches, _SLICE_BYTES)
        )

    word_counts = count_fingerprints(texts.select("text"), hash_words)
    frequency_ranks = texts.sparkSession.sparkContext.broadcast(
        (4 * np.log2(word_counts + 1)).astype(np.uint8)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = split_text_batches([batch], _SLICE_BYTES)
            yield pa.concat_batches(
                [
                    sketch_lines(batch_slice, frequency_ranks.value, percent)
                    for batch_slice in slices
                ]
            )

    first_sketch = F.min(F.struct(*LINE_KEY_COLUMNS, "size", "prefix", "bitmap")).alias(
        "first"
    )
    sketches = texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)
    return sketches.groupBy(*SET_DIGEST_COLUMNS).agg(first_sketch).select("first.*")


def _find_near_duplicate_lines(
    texts: DataFrame, sketches: DataFrame, percent: int, max_postings_per_list: int
) -> DataFrame:
    """Return the ``LINE_KEY_COLUMNS`` of lines similar to an earlier one, broadcast if small."""
    sc = texts.sparkSession.sparkContext
    posting_counts = _count_prefix_words(sketches)
    partition_counts = np.maximum(-(-posting_counts // max_postings_per_list), 1)
    num_buckets = _num_buckets_for_postings(posting_counts.sum(), texts.sparkSession)
    partitioning = PostingListPartitioning(
        sc.broadcast(
            partition_counts.astype(np.min_scalar_type(partition_counts.max()))
        ),
        num_buckets,
    )

    postings = _build_postings(sketches, partitioning, percent, probes=True)
    initial_candidates = _generate_candidate_pairs(
        postings, partitioning, percent, exhaustive=False
    )
    duplicates = broadcast_if_small(
        _verify_candidates(initial_candidates, texts, percent)
    )

    partially_searched = sketches.join(
        broadcast_if_small(initial_candidates.select(*LINE_KEY_COLUMNS)),
        LINE_KEY_COLUMNS,
        "left_semi",
    )
    if partition_counts.max() > 1:
        partially_searched = partially_searched.unionByName(
            _filter_to_split_lists(sketches, partitioning)
        ).dropDuplicates(LINE_KEY_COLUMNS)
    pending = checkpoint_and_release_shuffles(
        partially_searched.join(duplicates, LINE_KEY_COLUMNS, "left_anti").hint(
            "rebalance"
        )
    )
    if pending.isEmpty():
        return duplicates

    probe_counts = _count_prefix_words(pending)
    probed_cells = sc.broadcast(probe_counts > 0)
    expected_postings = (probe_counts * partition_counts + posting_counts)[
        probe_counts > 0
    ]
    partitioning = partitioning._replace(
        buckets=_num_buckets_for_postings(expected_postings.sum(), texts.sparkSession)
    )
    probe_postings = _build_postings(
        pending, partitioning, percent, probes=True, to_all_parts=True
    )
    index_postings = _build_postings(
        sketches, partitioning, percent, probes=False, only_cells=probed_cells
    )
    remaining_candidates = _generate_candidate_pairs(
        probe_postings.unionByName(index_postings),
        partitioning,
        percent,
        exhaustive=True,
    )
    return broadcast_if_small(
        duplicates.unionByName(_verify_candidates(remaining_candidates, texts, percent))
    )


def _num_buckets_for_postings(num_postings: int, spark: SparkSession) -> int:
    return max(math.ceil(num_postings / _POSTINGS_PER_BUCKET), get_parallelism(spark))


def _count_prefix_words(sketches: DataFrame) -> np.ndarray:
    return count_fingerprints(
        sketches.select("prefix"),
        lambda batches: (unpack_prefix_words(batch["prefix"])[0] for batch in batches),
    )


def _filter_to_split_lists(
    sketches: DataFrame, partitioning: PostingListPartitioning
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths = unpack_prefix_words(batch["prefix"])
            is_split = partitioning.parts.value[cell_index(words)] > 1
            yield batch.filter(
                np.logical_or.reduceat(is_split, counts_to_offsets(lengths)[:-1])
            )

    return sketches.mapInArrow(filter_batches, sketches.schema)


def _build_postings(
    sketches: DataFrame, partitioning: PostingListPartitioning, percent: int, **options
) -> DataFrame:
    def emit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from emit_postings(batch, partitioning, percent, **options)

    return sketches.mapInArrow(emit_batches, POSTINGS_SCHEMA)


def _generate_candidate_pairs(
    postings: DataFrame,
    partitioning: PostingListPartitioning,
    percent: int,
    exhaustive: bool,
) -> DataFrame:
    pairs = (
        postings.repartitionById(partitioning.buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: find_candidates(bucket, percent, exhaustive),
            CANDIDATE_SCHEMA,
        )
    )
    return checkpoint_and_release_shuffles(pairs.distinct())


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return the later line of each candidate pair whose actual words meet the Jaccard threshold."""
    line_keys = candidates.select(*LINE_KEY_COLUMNS).union(
        candidates.select(*EARLIER_LINE_KEY_COLUMNS)
    )
    distinct_keys = broadcast_if_small(line_keys.distinct())
    words = F.array_distinct(
        F.regexp_extract_all(lower_ascii(F.col("content")), F.lit(WORD_PATTERN), 0)
    )
    lines = checkpoint_and_release_shuffles(
        texts.join(distinct_keys, DOC_KEY_COLUMNS, "left_semi")
        .select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line", "content"),
        )
        .join(distinct_keys, LINE_KEY_COLUMNS, "left_semi")
        .select(*LINE_KEY_COLUMNS, words.alias("words"))
        .select(
            *LINE_KEY_COLUMNS,
            F.array_join("words", " ").alias("words"),
            F.size("words").alias("size"),
        )
        .dropDuplicates(LINE_KEY_COLUMNS)
    )
    earlier_lines = lines.toDF(
        *EARLIER_LINE_KEY_COLUMNS, "earlier_words", "earlier_size"
    )
    # Join order matters: Spark splits a skewed join only if the next step uses different keys.
    pairs = candidates.join(lines, LINE_KEY_COLUMNS).join(
        earlier_lines, EARLIER_LINE_KEY_COLUMNS
    )
    later_words = F.split("words", " ")
    earlier_words = F.split("earlier_words", " ")
    overlap = F.size(F.array_intersect(later_words, earlier_words)).cast("long")
    total_size = F.col("size").cast("long") + F.col("earlier_size")
    return (
        pairs.filter((100 + percent) * overlap >= percent * total_size)
        .select(*LINE_KEY_COLUMNS)
        .distinct()
    )

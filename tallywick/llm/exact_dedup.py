"""Exact deduplication that avoids shuffling the most frequently duplicated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.llm.corpus import lower_ascii, select_texts

MAX_TRACKED_DIGESTS = 10_000


def find_exact_duplicates(
    docs: DataFrame, max_tracked_digests: int = MAX_TRACKED_DIGESTS
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping the largest id per group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row. Null text is treated
    as empty, and null ids rank lowest. Duplicate rows each count towards ``group_size`` and get the
    same result. Other columns are ignored, and empty input returns no rows.

    A Misra-Gries sketch finds at most ``max_tracked_digests`` heavy hitters. Their groups are
    counted exactly and broadcast, so their rows are resolved without a shuffle. Only the remaining
    digests, which the sketch guarantees to be infrequent, are shuffled.
    """
    digest = F.unhex(F.sha2(lower_ascii(F.col("text")), 256))
    digests = materialize(select_texts(docs).select("doc_id", digest.alias("digest")))

    hot_candidates = F.broadcast(find_frequent_digests(digests, max_tracked_digests))
    verified_groups = _aggregate_by_digest(
        digests.join(hot_candidates, "digest", "left_semi")
    ).filter("group_size > 1")
    hot_groups = F.broadcast(materialize(verified_groups))

    cold_rows = digests.join(hot_groups, "digest", "left_anti")
    resolved = digests.join(hot_groups, "digest").unionByName(
        cold_rows.join(_aggregate_by_digest(cold_rows), "digest")
    )
    return resolved.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_frequent_digests(digests: DataFrame, k: int) -> DataFrame:
    """Return at most ``k`` values of ``digest``, including all that occur in over ``7 / k`` of rows.

    ``approx_top_k`` is Spark's Misra-Gries sketch, in the mergeable form of Anderson et al.
    (2017): each task keeps a fixed number of counters and decrements them all when none is free.
    Only the sketches are shuffled.
    """
    sketch = F.expr(f"approx_top_k(hex(digest), {k:d}, {k:d})")
    items = digests.agg(sketch.alias("summary")).select(
        F.explode("summary.item").alias("item")
    )
    return items.select(F.unhex("item").alias("digest"))


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )

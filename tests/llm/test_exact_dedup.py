"""Tests for exact deduplication, covering both heavy-hitter and infrequent digests."""

from hashlib import sha256

import pytest

from tallywick.llm import queries, queries_sql
from tallywick.llm.exact_dedup import find_exact_duplicates, find_frequent_digests
from tests.checking import assert_rows_equal, assert_scalable
from tests.llm.samples import EDGE_CASE_ROWS, documents, fetch_sql_rows


def reference_exact_dedup(rows):
    digests = [sha256((text or "").encode().lower()).hexdigest() for _, text in rows]
    for (doc_id, _), digest in zip(rows, digests):
        group_ids = [
            other_id
            for (other_id, _), other_digest in zip(rows, digests)
            if other_digest == digest
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert_scalable(result)
    assert_rows_equal(result, fetch_sql_rows(queries_sql.EXACT_COPIES, sample_dir))


@pytest.mark.parametrize("counters", [4, 30, 10_000])
def test_result_is_independent_of_heavy_hitter_split(spark, many_partitions, counters):
    texts = ["Hot É", "hot É", "hot é"] * 60 + [f"rare {i % 150}" for i in range(220)]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), counters),
        reference_exact_dedup(rows),
    )


def test_sketch_retains_all_frequent_digests(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END"
    digests_df = spark.range(0, 30_000, 1, 7).selectExpr(
        f"binary(string({value_expr})) AS digest"
    )
    frequent_digests = {
        row.digest for row in find_frequent_digests(digests_df, 128).collect()
    }
    assert {b"-1", b"-2"} <= frequent_digests and len(frequent_digests) <= 128


def test_empty_input_returns_no_rows(no_docs):
    assert_rows_equal(find_exact_duplicates(no_docs), [])

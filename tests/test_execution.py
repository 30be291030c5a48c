"""Test checkpoint storage, size-based broadcasts, predicate pushdown and partition pruning."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallywick.execution import (
    join_group_summary,
    broadcast_if_small,
    run_concurrently,
    materialize,
    configure_checkpoint_dir,
)
from tallywick.plans import alerts, ingest, kpis, metrics
from tallywick.sources.folders import output_folder
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_physical_plan


def test_temporary_output_uses_unique_path_in_checkpoint_dir(spark):
    first_path, second_path = (output_folder(spark, None, "job").path for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        configure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_truncates_lineage_without_caching(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path), mode="append")
    materialized_df = materialize(spark.read.parquet(str(tmp_path)))
    for path in tmp_path.glob("*.parquet"):
        path.unlink()
    assert not materialized_df.is_cached
    assert materialized_df.agg(F.sum("id")).first()[0] == 4950


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_below_size_threshold(
    spark, many_partitions, length, is_broadcast
):
    lookup_df = make_df(spark, "id bigint, text string", [(1, "x" * length), (2, None)])
    joined_df = spark.range(100).join(
        broadcast_if_small(lookup_df, max_bytes=500), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 2


def test_joining_empty_summary_yields_nulls(spark):
    empty_summary = spark.range(0).select(F.col("id").alias("total"))
    assert_rows_equal(
        join_group_summary(spark.range(2), empty_summary), [(0, None), (1, None)]
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(metrics.user_ctr(spark, sample_dir, groups=[2]))
    assert "struct<user_id:bigint,action:string,ts:timestamp_ntz,exp_group:int>" in plan
    assert "GreaterThanOrEqual(ts,2024-01-15T00:00)" in plan
    assert "EqualTo(exp_group,2)" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        kpis.top_posts(spark, sample_dir)
    )


def test_jobs_prune_day_partitions_of_stored_logs(spark, sample_dir, tmp_path):
    ingest.event_logs_store(spark, sample_dir, out_dir=str(tmp_path))
    jobs = [kpis.feed_week_over_week, kpis.audience_overlap, alerts.same_slot_metrics]
    expected_results = [job(spark, str(tmp_path)).collect() for job in jobs]
    # Deliberately corrupt one day's files so that any job that reads them fails.
    for path in tmp_path.glob("*/day=2024-01-09/*.parquet"):
        path.write_bytes(b"not Parquet")
    for job, rows in zip(jobs, expected_results):
        assert rows
        assert_rows_equal(job(spark, str(tmp_path)), rows)

"""Tests for load retries, failure recovery and late-data restatement."""

from datetime import date

import pytest

from tallywick.operators import rollups
from tallywick.plans import loads, loads_sql
from tallywick.sources.folders import Folder
from tallywick.sources.schemas import FEED_LOG, MESSAGE_LOG
from tallywick.sources.tables import DailyPartitionedTable
from tests.builders import (
    at,
    generate_edge_case_tables,
    make_event,
    make_df,
    make_message,
    write_tables,
)
from tests.checking import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    stopping,
)

RUN_DATE = date(2024, 1, 30)


def test_report_slices_attribute_full_message_counts_to_each_user_profile(spark):
    feed = make_df(
        spark,
        FEED_LOG,
        [make_event(os="a"), make_event(os=None, action="like"), make_event(user_id=5)],
    )
    messages = make_df(
        spark,
        MESSAGE_LOG,
        [make_message(receiver_id=1), make_message(receiver_id=None)],
    )
    expected = [
        (RUN_DATE, "gender", "male", 1, 1, 4, 2),
        (RUN_DATE, "age", "25-35", 1, 1, 4, 2),
        (RUN_DATE, "os", "a", 1, 0, 2, 1),
        (RUN_DATE, "os", "unknown", 0, 1, 2, 1),
    ]
    assert_rows_equal(rollups.build_report_slices(feed, messages), expected)


def test_dimension_slices_can_use_event_date(spark, awkward_dir):
    slices = loads.dimension_slices(spark, awkward_dir, stamp_event_day=True)
    assert_rows_equal(slices.select("date").distinct(), [(date(2024, 1, 29),)])


def test_daily_load_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loads.daily_report_load(
            spark, awkward_dir, table_dir=str(tmp_path), catalog_name="nightly"
        )
    catalog_df = spark.sql("SELECT date, * EXCEPT (date) FROM nightly")
    assert_matches_sql(catalog_df, loads_sql.DAILY_REPORT_LOAD, awkward_dir)


def test_empty_load_clears_run_date_partition(spark, tmp_path):
    stale_rows = [(day, "os", "", 1, 2, 3, 4) for day in (date(2024, 1, 29), RUN_DATE)]
    data_dir = write_tables(tmp_path / "in", daily_report=stale_rows)
    for _ in range(2):
        report_df = loads.daily_report_load(
            spark, data_dir, table_dir=str(tmp_path / "table")
        )
        assert_rows_equal(report_df, stale_rows[:1])


def test_append_preserves_existing_files(spark, awkward_dir, tmp_path):
    initial_rows = loads.daily_report_append(
        spark, awkward_dir, table_dir=str(tmp_path)
    ).collect()
    files_before = list_parquet_files(tmp_path)
    appended_df = loads.daily_report_append(spark, awkward_dir, table_dir=str(tmp_path))
    assert files_before < list_parquet_files(tmp_path)
    assert_rows_equal(
        appended_df, initial_rows + loads.dimension_slices(spark, awkward_dir).collect()
    )


def test_interrupted_backfill_loads_only_missing_partitions(
    spark, awkward_dir, tmp_path
):
    with stopping(DailyPartitionedTable, "replace_days", on_call=2), pytest.raises(
        Stopped
    ):
        loads.daily_report_backfill(
            spark, awkward_dir, table_dir=str(tmp_path), days_per_commit=8
        )
    committed_files = list_parquet_files(tmp_path)
    assert len(committed_files) == 8

    report_df = loads.daily_report_backfill(spark, awkward_dir, table_dir=str(tmp_path))
    assert_matches_sql(report_df, loads_sql.DAILY_REPORT_BACKFILL, awkward_dir)
    assert committed_files < list_parquet_files(tmp_path)


def test_restatement_updates_table_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert (
        loads.daily_report_late_restate(
            spark, awkward_dir, table_dir=str(tmp_path)
        ).count()
        > 0
    )
    files_before = list_parquet_files(tmp_path)
    assert (
        loads.daily_report_late_restate(
            spark, awkward_dir, table_dir=str(tmp_path)
        ).count()
        == 0
    )
    report_df = loads.daily_report_backfill(spark, awkward_dir, table_dir=str(tmp_path))
    assert list_parquet_files(tmp_path) == files_before
    assert_matches_sql(report_df, loads_sql.DAILY_REPORT_BACKFILL, awkward_dir)


def test_restatement_rewrites_only_partitions_with_new_late_rows(spark, tmp_path):
    days = ["2024-01-10", "2024-01-11", "2024-01-12"]
    feed = [make_event(day) for day in days]
    messages = [make_message(day) for day in days]
    table_path = tmp_path / "table"
    on_time_dir = write_tables(
        tmp_path / "then", feed_actions=feed, message_actions=messages
    )
    loads.daily_report_backfill(spark, on_time_dir, table_dir=str(table_path))
    files_before = list_parquet_files(table_path)

    feed += [
        make_event(days[0], loaded_at="2024-01-15"),
        make_event(days[1], os="b", loaded_at="2024-01-20"),
    ]
    data_dir = write_tables(
        tmp_path / "now", feed_actions=feed, message_actions=messages
    )
    changes = loads.daily_report_late_restate(
        spark, data_dir, table_dir=str(table_path), loaded_since=at("2024-01-20")
    )
    expected = [("male", "update", 2), ("25-35", "update", 2), ("b", "insert", 1)]
    assert_rows_equal(changes.select("value", "change", "views"), expected)
    assert [
        path.parent.name for path in files_before - list_parquet_files(table_path)
    ] == ["date=2024-01-12"]


def test_user_totals_upsert_handles_out_of_order_batches_and_retries(
    spark, awkward_dir, tmp_path
):
    feed = generate_edge_case_tables(seed=1)["feed_actions"]
    table_path = tmp_path / "table"

    def upsert_batch(dir_name, rows):
        data_dir = write_tables(tmp_path / dir_name, feed_actions=rows)
        try:
            return loads.user_totals_upsert(spark, data_dir, table_dir=str(table_path))
        finally:
            (tmp_path / dir_name / "feed_actions.parquet").write_text(
                "no longer readable"
            )

    upsert_batch("later", feed[1000:])
    files_before = list_parquet_files(table_path)
    with stopping(Folder, "write_text"), pytest.raises(Stopped):
        upsert_batch("stopped", feed[:1000])
    upsert_batch("earlier", feed[:1000])
    totals = upsert_batch("again", feed[:999:-1])
    assert files_before < list_parquet_files(table_path)

    expected_sql = f"SELECT * EXCLUDE (n_batches) FROM ({loads_sql.USER_TOTALS_UPSERT})"
    assert_matches_sql(totals.drop("n_batches"), expected_sql, awkward_dir)
    assert_rows_equal(totals.select("n_batches").distinct(), [(1,), (2,)])

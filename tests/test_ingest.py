"""Test that ingestion into typed and quarantine tables never loses, alters or duplicates rows."""

import pytest

from tallywick.execution import default_settings, get_parallelism
from tallywick.operators.exports import repeat_rows
from tallywick.plans import ingest, ingest_sql
from tallywick.sources.inputs import FEED, MESSAGES
from tallywick.sources.tables import UnpartitionedTable, AppendOnlyLogTable
from tests.builders import (
    deliver,
    make_event,
    make_export_lines,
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

# Synthetic export lines.
FEED_LINE = "1\t2\tview\t2024-01-31 08:05:09\t0\t30\t\t\\N\tAland\t1"
NULL_TIMESTAMP_LINE = FEED_LINE.replace("2024-01-31 08:05:09", "\\N")
MESSAGE_LINE = "1\t2\t2024-01-05 10:00:00"


def test_stored_and_quarantined_rows_reconcile_with_source(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        counts = ingest.event_logs_store(spark, awkward_dir, out_dir=str(tmp_path))
    assert_matches_sql(counts, ingest_sql.EVENT_LOGS_STORE, awkward_dir)
    for log in FEED, MESSAGES:
        quarantined_df = spark.read.parquet(str(tmp_path / f"{log.name}_quarantine"))
        written_df = log.read(spark, str(tmp_path)).unionByName(
            quarantined_df.drop("reason", "delivery")
        )
        assert_rows_equal(
            written_df.drop("day"), log.read(spark, awkward_dir).collect()
        )


def test_late_delivery_is_appended_to_day_partition_exactly_once(spark, tmp_path):
    first_batch = [make_event("2024-01-10")] * 5 + [make_event("2024-01-10", None)]
    second_batch = [
        make_event("2024-01-10"),
        make_event("2024-01-10", action="?", loaded_at="2024-01-13"),
    ]
    out_dir = tmp_path / "out"

    def run_ingest(folder, *batches):
        for rows in batches:
            deliver(tmp_path / folder, FEED, rows)
        deliver(tmp_path / folder, MESSAGES, [])
        counts = ingest.event_logs_store(
            spark, str(tmp_path / folder), out_dir=str(out_dir)
        )
        return counts.select("outcome", "n_rows")

    run_ingest("first", first_batch)
    with stopping(UnpartitionedTable, "append_missing"), pytest.raises(Stopped):
        run_ingest("second", second_batch)
    expected = [("stored", 6), ("no_user", 1), ("bad_action", 1)]
    assert_rows_equal(run_ingest("second"), expected)
    files_before = list_parquet_files(out_dir)
    assert_rows_equal(run_ingest("first", second_batch), expected)
    assert list_parquet_files(out_dir) == files_before


def test_log_is_written_in_small_partitions_without_sort(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "in"
    n_files = 2 * get_parallelism(spark)
    for user_id in range(n_files):
        deliver(
            data_dir,
            FEED,
            [make_event(f"2024-01-0{day}", user_id) for day in (2, 1, 2)],
        )
    deliver(data_dir, MESSAGES, [])
    original_deliver = AppendOnlyLogTable.deliver
    plans = []
    task_counts = []

    def spy_deliver(table, name, rows):
        if table.folder.path.endswith(FEED.file_name):
            # A sort added by the writer only appears in the plan of the write itself.
            table.register("stored_feed")
            statement = "EXPLAIN INSERT INTO stored_feed SELECT * FROM {rows}"
            plans.append(spark.sql(statement, rows=rows).first().plan)
            spark.sql("DROP TABLE stored_feed")
            task_counts.append(rows.rdd.getNumPartitions())
        original_deliver(table, name, rows)

    monkeypatch.setattr(AppendOnlyLogTable, "deliver", spy_deliver)
    monkeypatch.setattr(ingest, "STORED_BYTES_PER_TASK", 2000)
    original_conf = spark.conf.getAll
    ingest.event_logs_store(spark, str(data_dir))
    assert "WriteFiles" in plans[0]
    assert "Sort [" not in plans[0]
    assert task_counts == [n_files]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_days", [0, 3, 30])
def test_edge_case_rows_are_stored_unchanged_for_any_day_count(spark, tmp_path, n_days):
    timestamps = [f"2024-01-{day:02}" if day else None for day in range(n_days)]
    feed = [
        make_event(ts, user_id, os=None)
        for user_id in (1, None, 1)
        for ts in timestamps
    ]
    data_dir = write_tables(tmp_path / "in", feed_actions=feed)
    out_dir = tmp_path / "out"
    counts = ingest.event_logs_store(spark, data_dir, out_dir=str(out_dir))
    assert_matches_sql(counts, ingest_sql.EVENT_LOGS_STORE, data_dir)
    stored_df = spark.read.schema(FEED.schema).parquet(str(out_dir / FEED.file_name))
    valid_df = FEED.read(spark, data_dir).dropna(subset=["ts", "user_id"])
    assert_rows_equal(stored_df.select(*FEED.schema.names), valid_df.collect())


def test_merge_preserves_previously_merged_rows(spark, tmp_path):
    other_line = MESSAGE_LINE.replace("1\t2", "3\t4")
    out_dir = str(tmp_path / "out")
    for name, line in (
        ("first", MESSAGE_LINE),
        ("second", other_line),
        ("again", MESSAGE_LINE),
    ):
        tables = dict(
            message_actions=[make_message("2024-01-05", 9)],
            message_lines=make_export_lines(line),
        )
        ingest.message_lines_merge(
            spark, write_tables(tmp_path / name, **tables), out_dir=out_dir
        )
    assert_rows_equal(
        MESSAGES.read(spark, out_dir).select("user_id"), [(1,), (3,), (9,)]
    )


def test_overlapping_exports_are_deduplicated(spark, tmp_path):
    lines = make_export_lines(
        FEED_LINE, NULL_TIMESTAMP_LINE, None, FEED_LINE, FEED_LINE + "\r"
    )
    out_dir = tmp_path / "out"
    for name, export in (
        ("first", lines[:3]),
        ("second", lines[1:] * 2),
        ("again", lines[1:]),
    ):
        data_dir = write_tables(tmp_path / name, feed_lines=export)
        ingest.feed_lines_ingest(spark, data_dir, out_dir=str(out_dir))

    stored_df = spark.read.parquet(str(out_dir / "exported_feed"))
    expected = [
        (0, "2024-01-31", "", None),
        (1, None, "", None),
        (3, "2024-01-31", "", None),
    ]
    assert_rows_equal(
        stored_df.selectExpr("line_id", "string(day)", "os", "source"), expected
    )
    expected_quarantined = [
        (2, "export.tsv", None, "bad_shape"),
        (4, "export.tsv", FEED_LINE + "\r", "bad_value"),
    ]
    assert_rows_equal(
        spark.read.parquet(str(out_dir / "feed_lines_quarantine")), expected_quarantined
    )


def test_merge_is_idempotent(spark, tmp_path):
    logged_rows = [
        make_message("2024-01-05 10:00:00.999999"),
        make_message(None),
        make_message("2024-01-09"),
    ]
    lines = make_export_lines(*[MESSAGE_LINE] * 3, "1\t\\N\t2024-01-05 10:00:00")
    data_dir = write_tables(
        tmp_path / "in", message_actions=logged_rows, message_lines=lines
    )
    out_dir = tmp_path / "out"
    count_columns = "n_exported", "n_logged", "n_added", "n_after"

    for expected in (3, 1, 2, 3), (3, 3, 0, 3):
        merge_stats = ingest.message_lines_merge(spark, data_dir, out_dir=str(out_dir))
        assert_rows_equal(merge_stats.select(*count_columns), [expected])
    unchanged_df = (
        MESSAGES.read(spark, str(out_dir)).filter("day(loaded_at) != 30").drop("day")
    )
    assert_rows_equal(unchanged_df, [row.values() for row in logged_rows])

    files_before = list_parquet_files(out_dir / MESSAGES.file_name)
    (out_dir / "message_lines.parquet").symlink_to(
        tmp_path / "in" / "message_lines.parquet"
    )
    in_place_stats = ingest.message_lines_merge(
        spark, str(out_dir), out_dir=f"file://{out_dir}/"
    )
    assert_rows_equal(in_place_stats.select(*count_columns), [(3, 3, 0, 3)])
    assert list_parquet_files(out_dir / MESSAGES.file_name) == files_before
    assert spark.read.parquet(str(out_dir / "message_lines_quarantine")).count() == 1


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    repeat_counts = [("none", 0), ("one", 1), ("whole chunks", 20), ("many", 1234)]
    repeated_df = repeat_rows(
        make_df(spark, "name string, n bigint", repeat_counts), "n", chunk=10
    )
    assert_rows_equal(repeated_df.groupBy("name").count(), repeat_counts[1:])
    assert repeated_df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_audit_scales_map_and_reduce_tasks_with_log_size(spark, tmp_path, monkeypatch):
    n_files = 4 * max(8, get_parallelism(spark))
    for post_id in range(n_files):
        deliver(
            tmp_path,
            FEED,
            [make_event(user_id=user_id, post_id=post_id) for user_id in range(50)],
        )
    deliver(tmp_path, MESSAGES, [])
    file_size = min(
        path.stat().st_size for path in (tmp_path / FEED.file_name).iterdir()
    )
    monkeypatch.setattr(ingest, "AUDITED_BYTES_PER_TASK", file_size)

    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    original_conf = spark.conf.getAll
    no_coalesce_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with default_settings(spark, no_coalesce_conf):
        ingest.log_delivery_audit(spark, str(tmp_path)).collect()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    task_counts = [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]
    assert sum(count >= n_files for count in task_counts) == 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_files", [0, 20])
def test_audit_detects_duplicate_edge_case_rows_across_files(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(ingest, "AUDITED_BYTES_PER_TASK", 2000)
    feed = [
        make_event(None),
        make_event(user_id=None),
        make_event(os=None),
        make_event(os=""),
        *[make_event()] * 5,
    ]
    for log, rows in (FEED, feed), (
        MESSAGES,
        [make_message(None), make_message(receiver_id=None)],
    ):
        for batch in [], *[rows] * n_files:
            deliver(tmp_path, log, batch)
    audit_df = ingest.log_delivery_audit(spark, str(tmp_path))
    assert_matches_sql(audit_df, ingest_sql.LOG_DELIVERY_AUDIT, tmp_path)

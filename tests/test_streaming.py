"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywick import execution
from tallywick.operators.comparisons import join_experiments
from tallywick.periods import with_day
from tallywick.plans.ingest import event_logs_store
from tallywick.sources import ledgers
from tallywick.sources.folders import Folder
from tallywick.sources.inputs import EXPERIMENTS, FEED, MESSAGES
from tallywick.sources.ledgers import MicroBatchStore, UpsertTable
from tallywick.sources.tables import SummaryTable
from tallywick.streaming import alerts, daily, deduplication, experiments
from tallywick.streaming.alerts_sql import EXACT_SLOT_USERS
from tallywick.streaming.runner import STREAM_SETTINGS, run_stream
from tests.builders import (
    at,
    generate_edge_case_tables,
    deliver,
    make_event,
    make_message,
    write_tables,
)
from tests.checking import (
    JOBS,
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    get_physical_plan,
    get_reference_sql,
    stopping,
)

# Where to inject a failure in each job: after a batch has written output, but before it commits.
CRASH_POINTS = {
    "stream_experiment_monitor": (UpsertTable, "read", 2),
    "stream_feed_dedup": (MicroBatchStore, "record", 1),
    "stream_slot_metrics": (MicroBatchStore, "record", 2),
    "stream_daily_report": (MicroBatchStore, "record", 2),
    "stream_sigma_alerts": (SummaryTable, "overwrite_days", 2),
}
DEFAULT_CRASH_POINT = (SummaryTable, "overwrite_days", 1)


def split_into_thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def read_state_keys(spark, out_dir):
    return (
        spark.read.format("statestore")
        .load(str(out_dir / "checkpoint"))
        .select("key.*")
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_after_crash(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=2, size=900)
    data_dir = tmp_path / "in"
    batches = {log: split_into_thirds(tables[log.name]) for log in (FEED, MESSAGES)}

    def run_job():
        return JOBS[name](
            spark, str(data_dir), out_dir=str(tmp_path / "out"), files_per_batch=1
        )

    deliver(data_dir, EXPERIMENTS, tables[EXPERIMENTS.name])
    for log, (first_batch, _, _) in batches.items():
        deliver(data_dir, log, first_batch)
    run_job()
    for log, (_, *remaining_batches) in batches.items():
        for rows in remaining_batches:
            deliver(data_dir, log, rows)
    with stopping(*CRASH_POINTS.get(name, DEFAULT_CRASH_POINT)):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
    # Each slot has so few users here that even the approximate distinct count must be exact.
    assert_matches_sql(run_job(), get_reference_sql(name) or EXACT_SLOT_USERS, data_dir)
    assert not STREAM_SETTINGS.keys() & spark.conf.getAll.keys()


@pytest.mark.parametrize(
    "name", ["stream_slot_metrics", "stream_daily_report", "stream_feed_dedup"]
)
def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path / "in", **generate_edge_case_tables(seed=4, size=200)
    )
    out_dir = tmp_path / "out"
    JOBS[name](spark, data_dir, out_dir=str(out_dir))
    for commit_file in (out_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_matches_sql(
        JOBS[name](spark, data_dir, out_dir=str(out_dir)),
        get_reference_sql(name),
        data_dir,
    )


def test_clock_skew_and_lagging_log_do_not_drop_rows(spark, tmp_path):
    data_dir = tmp_path / "in"
    feed = [
        [
            make_event("2024-01-01 12:01"),
            make_event("2024-03-01 00:00", loaded_at="2024-01-01 12:02"),
        ],
        [make_event("2024-01-01 12:30")],
        [make_event("2024-01-01 12:30")],
        [
            make_event("2024-01-01 12:14", user_id, loaded_at="2024-01-01 12:30")
            for user_id in (1, 2)
        ],
        [
            make_event("2024-01-01 12:14", 3, loaded_at="2024-01-01 12:30:01"),
            make_event("2024-03-01 00:01"),
        ],
    ]
    messages = [
        [make_message("2024-01-01 09:01")],
        [make_message("2024-01-01 09:02", user_id=5)],
    ]
    for feed_rows, message_rows in zip(feed, [messages[0], [], [], [], messages[1]]):
        deliver(data_dir, FEED, feed_rows)
        deliver(data_dir, MESSAGES, message_rows)
    slots_df = alerts.stream_slot_metrics(spark, str(data_dir), files_per_batch=1)
    expected = [
        (at("2024-01-01 09:00"), None, None, 2, 1),
        (at("2024-01-01 12:00"), 2, 3, None, None),
        (at("2024-01-01 12:30"), 1, 2, None, None),
        (at("2024-03-01 00:00"), 1, 2, None, None),
    ]
    assert_rows_equal(
        slots_df.select("slot", "n_users", "n_views", "n_senders", "n_receivers"),
        expected,
    )


@pytest.mark.parametrize("name", ["stream_slot_metrics", "stream_sigma_alerts"])
def test_out_of_order_files_do_not_drop_rows(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=5, size=600)
    for log in FEED, MESSAGES:
        for rows in reversed(
            split_into_thirds(
                sorted(tables[log.name], key=lambda row: row["loaded_at"])
            )
        ):
            deliver(tmp_path, log, rows)
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path), files_per_batch=1),
        get_reference_sql(name),
        tmp_path,
    )


def test_streams_day_partitioned_log_in_small_batches(spark, awkward_dir, tmp_path):
    event_logs_store(spark, awkward_dir, out_dir=str(tmp_path))
    alerts_df = alerts.stream_sigma_alerts(spark, str(tmp_path), files_per_batch=8)
    assert_matches_sql(alerts_df, get_reference_sql("stream_sigma_alerts"), tmp_path)


def test_persists_alerts_only_for_closed_slots(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    deliver(data_dir, MESSAGES, [])

    def ingest_and_collect_alerts(feed):
        deliver(data_dir, FEED, feed)
        returned_df = alerts.stream_sigma_alerts(
            spark, str(data_dir), out_dir=str(out_dir)
        )
        alert_dfs = returned_df, spark.read.parquet(str(out_dir / "alerts"))
        return [
            sorted((row.slot.day, row.level) for row in df.collect())
            for df in alert_dfs
        ]

    initial_events = [
        make_event(f"2024-01-0{day} 12:01") for day in (1, 1, 1, 2, 2, 2, 2, 3)
    ]
    assert ingest_and_collect_alerts(initial_events) == [
        [(2, "minor"), (3, "drop")],
        [(2, "minor")],
    ]
    files_before = list_parquet_files(out_dir / "alerts")
    remaining_events = [make_event("2024-01-03 12:09")] * 8
    assert ingest_and_collect_alerts(remaining_events) == [
        [(2, "minor"), (3, "surge")],
        [(2, "minor")],
    ]
    assert (
        ingest_and_collect_alerts([make_event("2024-01-03 12:31")])
        == [[(2, "minor"), (3, "surge")]] * 2
    )
    assert files_before < list_parquet_files(out_dir / "alerts")


def test_daily_report_does_not_rewrite_unchanged_partition(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"

    def ingest_and_get_report(feed, messages):
        deliver(data_dir, FEED, feed)
        deliver(data_dir, MESSAGES, messages)
        report_df = daily.stream_daily_report(
            spark, str(data_dir), out_dir=str(out_dir)
        )
        return report_df.filter("variable = 'os'").select(
            "value", "views", "messages_sent"
        )

    assert_rows_equal(
        ingest_and_get_report([make_event()], [make_message()]), [("north", 1, 1)]
    )
    files_before = list_parquet_files(out_dir / "results")
    assert_rows_equal(
        ingest_and_get_report([make_event(user_id=7, os="south")] * 2, []),
        [("north", 1, 1)],
    )
    assert list_parquet_files(out_dir / "results") == files_before
    assert_rows_equal(
        ingest_and_get_report([], [make_message(user_id=7)]),
        [("north", 1, 1), ("south", 2, 1)],
    )


@pytest.mark.parametrize("last_message", ["2024-01-01 09:00", "2024-01-03 13:01"])
def test_alert_waits_only_for_its_source_log(spark, tmp_path, last_message):
    data_dir = tmp_path / "in"

    def ingest_and_get_alerts(feed, messages):
        deliver(data_dir, FEED, feed)
        deliver(data_dir, MESSAGES, messages)
        options = dict(include_open=False, out_dir=str(tmp_path / "out"))
        return alerts.stream_sigma_alerts(spark, str(data_dir), **options).select(
            "value", "level"
        )

    baseline_events = [
        make_event("2024-01-01 12:01"),
        make_event("2024-01-02 12:01"),
    ] * 2
    initial_events = [*baseline_events, make_event("2024-01-03 12:01")]
    assert_rows_equal(
        ingest_and_get_alerts(initial_events, [make_message(last_message)]), []
    )
    late_events = [make_event("2024-01-03 12:14", loaded_at="2024-01-03 12:30")] * 8
    assert_rows_equal(
        ingest_and_get_alerts([*late_events, make_event("2024-01-03 12:31")], []),
        [(9, "surge")],
    )
    assert_rows_equal(
        ingest_and_get_alerts([make_event("2024-01-03 14:01")], []), [(9, "surge")]
    )


def test_monitor_evicts_batch_state_but_keeps_running_totals(spark, tmp_path):
    data_dir = tmp_path / "in"
    deliver(
        data_dir,
        EXPERIMENTS,
        generate_edge_case_tables(seed=0, size=0)[EXPERIMENTS.name][:1],
    )
    for _ in range(4):
        deliver(data_dir, FEED, [make_event("2024-01-16")])
    feed_df = with_day(FEED.stream(spark, str(data_dir), files_per_batch=1))
    enrolled_df = join_experiments(feed_df, EXPERIMENTS.read(spark, str(data_dir)))
    counts_df = experiments.running_counts(enrolled_df, keep_batch_counts="0 seconds")
    views_per_batch = []

    def record_views(batch_df, _):
        views_per_batch.append(sorted(row.views for row in batch_df.collect()))

    run_stream(counts_df, Folder(spark, str(tmp_path)), record_views, None)
    assert views_per_batch == [[1, 1], [1, 2], [1, 3], [1, 4]]
    assert read_state_keys(spark, tmp_path).count() == 2


def test_post_reenters_top_posts_without_rewriting_other_partitions(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"

    def ingest_and_get_top_posts(*rows):
        deliver(data_dir, FEED, list(rows))
        top_posts_df = daily.stream_top_posts(
            spark, str(data_dir), size=1, out_dir=str(out_dir)
        )
        return top_posts_df.filter("day = '2024-01-29'").select("post_id", "n_views")

    assert_rows_equal(
        ingest_and_get_top_posts(
            make_event("2024-01-02"), *[make_event(post_id=7)] * 2
        ),
        [(7, 2)],
    )
    files_before = list_parquet_files(out_dir / "results" / "day=2024-01-02")
    assert_rows_equal(ingest_and_get_top_posts(*[make_event(post_id=8)] * 3), [(8, 3)])
    assert_rows_equal(ingest_and_get_top_posts(make_event(post_id=7)), [(7, 3)])
    assert list_parquet_files(out_dir / "results" / "day=2024-01-02") == files_before


def test_removes_duplicate_arriving_a_year_later_after_restart(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    for loaded_at in "2024-01-29 10:00", "2025-01-29 10:00":
        deliver(
            data_dir,
            FEED,
            [
                make_event(os=None, loaded_at=loaded_at),
                make_event(None, loaded_at=loaded_at),
            ],
        )
        deduplication.stream_feed_dedup(spark, str(data_dir), out_dir=str(out_dir))
    assert_rows_equal(
        FEED.read(spark, str(out_dir)).select("loaded_at"), [(at("2024-01-29 10:00"),)]
    )
    assert spark.read.parquet(str(out_dir / "feed_actions_quarantine")).count() == 2


def test_writes_and_indexes_backlog_with_one_shuffle(spark, awkward_dir):
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with (
        patch.object(DataFrameWriter, "parquet", record_plan_and_write),
        patch.object(
            DataFrame, "checkpoint", side_effect=AssertionError("A batch was copied.")
        ),
    ):
        counts_df = deduplication.stream_feed_dedup(spark, awkward_dir)
    assert len(re.findall(r"\(\d+\) Exchange", "".join(plans))) == 1
    assert_matches_sql(counts_df, get_reference_sql("stream_feed_dedup"), awkward_dir)


def test_dedup_avoids_count_only_scans(spark, tmp_path):
    feed = [make_event(), make_event(), make_event("2024-01-02"), make_event(None)]
    deliver(tmp_path, FEED, feed)
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def record_input_rows_and_stop(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    with (
        patch.object(StreamingQuery, "stop", record_input_rows_and_stop),
        patch.object(
            ledgers, "rows_per_day", wraps=ledgers.rows_per_day
        ) as rows_per_day_spy,
    ):
        deduplication.stream_feed_dedup(spark, str(tmp_path))
    assert sum(input_row_counts) == 2 * len(feed)
    rows_per_day_spy.assert_not_called()


def test_dedup_index_handles_batches_and_days_without_new_events(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    null_event = dict.fromkeys(FEED.schema.names) | dict(
        ts=at("2024-01-02"), loaded_at=at("2024-01-03")
    )
    # This date falls in the gap left by the Julian-to-Gregorian calendar cutover.
    cutover_event = make_event("1582-10-10")
    all_events = [null_event, cutover_event, make_event(), make_event(None)]
    for rows in (
        [],
        [make_event(None)] * 2,
        [null_event, null_event, cutover_event],
        [null_event, make_event()],
        all_events,
    ):
        deliver(data_dir, FEED, rows)
    counts_df = deduplication.stream_feed_dedup(
        spark, str(data_dir), out_dir=str(out_dir), files_per_batch=1
    )
    expected = [("1582-10-10", 1, 1), ("2024-01-02", 1, 0), ("2024-01-29", 1, 1)]
    assert_rows_equal(
        counts_df.selectExpr("string(day)", "n_events", "n_views"), expected
    )
    quarantine_df = spark.read.parquet(str(out_dir / "feed_actions_quarantine"))
    assert quarantine_df.columns == [*FEED.schema.names, "batch_id"]
    assert_rows_equal(quarantine_df.select("batch_id"), [(1,), (1,), (4,)])


def test_reads_backlog_in_small_input_splits(spark, tmp_path):
    deliver(tmp_path, FEED, [make_event(user_id=user_id) for user_id in range(1000)])
    (config_key,), partition_counts = deduplication.SMALL_SPLITS, []

    def record_partition_counts(df, folder, _, every):
        run_stream(
            df,
            folder,
            lambda batch_df, _: partition_counts.append(
                batch_df.rdd.getNumPartitions()
            ),
            every,
        )

    with (
        patch.dict(deduplication.SMALL_SPLITS, {config_key: "2k"}),
        patch.object(deduplication, "run_stream", record_partition_counts),
    ):
        deduplication.stream_feed_dedup(spark, str(tmp_path))
    assert partition_counts[0] > 1
    assert config_key not in spark.conf.getAll


def test_distributes_events_with_same_timestamp_across_tasks(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(ledgers, "FAN_IN", 2)
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    early_ts = at("2024-01-29 10:01")
    late_ts = at("2024-01-29 10:02")
    for user_ids in range(400), range(200, 600), range(601):
        deliver(
            data_dir,
            FEED,
            [
                make_event(user_id=n, loaded_at=t)
                for t in (late_ts, early_ts)
                for n in user_ids
            ],
        )
    deduplication.stream_feed_dedup(
        spark, str(data_dir), out_dir=str(out_dir), files_per_batch=1
    )
    stored_df = FEED.read(spark, str(out_dir)).select("user_id", "loaded_at")
    assert_rows_equal(stored_df, [(user_id, early_ts) for user_id in range(601)])
    table_dir = out_dir / FEED.file_name
    assert (
        max(
            pq.read_metadata(table_dir / file).num_rows
            for file in list_parquet_files(table_dir)
        )
        <= 100
    )

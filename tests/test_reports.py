"""Tests for daily report outputs and their handling of gaps in the logs."""

from datetime import date

from tallywick.plans import kpis, kpis_sql, reports
from tests.builders import make_event, make_message, write_tables
from tests.checking import assert_matches_sql, assert_rows_equal


def test_all_reports_write_html_and_csv_attachment(spark, tmp_path):
    feed = [
        *(make_event(post_id=post_id) for post_id in (9, 9, 9, 4, 4, 2, 2, 7)),
        make_event(user_id=2, post_id=9, action="like"),
        make_event("2024-01-30 00:00", post_id=1),
    ]
    messages = [
        make_message(user_id=2, receiver_id=8),
        make_message(user_id=3),
        make_message(user_id=None),
    ]
    data_dir = write_tables(
        tmp_path / "in", feed_actions=feed, message_actions=messages
    )
    out_dir = tmp_path / "out"

    reports.all_reports_run(spark, data_dir, out_dir=str(out_dir))

    assert (out_dir / "feed_report.html").read_text().splitlines() == [
        "<b>Feed service</b> report for <u>yesterday</u> (2024-01-29):",
        "DAU = 2",
        "Number of views = 8",
        "Number of likes = 1",
        "CTR = 12.5%",
    ]
    expected_top_posts = "are: 9 (3 views), 2 (2 views), 4 (2 views).\n"
    assert expected_top_posts in (out_dir / "top_posts_report.html").read_text()
    assert (out_dir / "combined_report.html").read_text().splitlines()[1:6] == [
        "DAU of the app = 3, among which 1 used messenger only, 1 used feed only and 1 used both.",
        "<b>Feed app</b>",
        "DAU = 2, total views = 8, total likes = 1",
        "<b>Messenger app</b>",
        "DAU = 2, messages sent = 3",
    ]
    attachment = (out_dir / "top20posts_2024-01-29.csv").read_text().splitlines()
    assert attachment == ["post_id,n_views,n_likes", "9,3,1", "2,2,0", "4,2,0", "7,1,0"]


def test_chart_data_covers_last_week(spark, awkward_dir, tmp_path):
    reports.all_reports_run(spark, awkward_dir, out_dir=str(tmp_path))
    messenger_sql = f"""SELECT day, n_users AS messenger_dau, n_messages AS messages
                    FROM ({kpis_sql.MESSENGER_DAILY_KPIS})"""
    chart_queries = {
        "feed": kpis_sql.FEED_WEEK_OVER_WEEK,
        "user_type": kpis_sql.AUDIENCE_OVERLAP,
        "messenger": messenger_sql,
    }
    for name, sql in chart_queries.items():
        chart_df = spark.read.parquet(str(tmp_path / f"{name}_chart.parquet"))
        assert_matches_sql(
            chart_df, f"FROM ({sql}) ORDER BY day DESC LIMIT 7", awkward_dir
        )


def test_stale_log_reports_zero_counts(spark, tmp_path):
    logs = dict(
        feed_actions=[make_event("2024-01-20")],
        message_actions=[make_message("2024-01-25")],
    )
    result = reports.all_reports_run(spark, write_tables(tmp_path, **logs))
    assert_rows_equal(
        result, [(date(2024, 1, 25), 0, 0, 0, None, "", 1, 1, 0, 1, 0, 1)]
    )


def test_ctr_is_null_for_day_without_views(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_actions=[make_event("2024-02-09", action="like")]
    )
    (row,) = reports.feed_report(spark, data_dir, run_date=date(2024, 2, 10)).collect()
    assert row.ctr is None
    assert row.text.endswith("CTR = n/a")


def test_csv_export_overwrites_existing_file(spark, sample_dir, empty_dir, tmp_path):
    csv_path = tmp_path / "top20posts_2024-01-29.csv"
    exported_df = reports.top_posts_csv_export(spark, sample_dir, out_dir=str(tmp_path))
    ranked_rows = sorted(exported_df.collect())
    assert csv_path.read_text().splitlines()[1:] == [
        ",".join(map(str, row[1:])) for row in ranked_rows
    ]
    reports.top_posts_csv_export(spark, empty_dir, out_dir=str(tmp_path))
    assert csv_path.read_text() == "post_id,n_views,n_likes\n"
    assert list(tmp_path.glob("[!.]*")) == [csv_path]


def test_missing_day_shifts_only_row_based_week_over_week_lag(spark, tmp_path):
    feed = [
        make_event(f"2024-01-{day}")
        for day in range(16, 30)
        if day != 25
        for _ in range(day)
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed)
    is_last_day = "day = '2024-01-29'"
    assert (
        kpis.feed_week_over_week(spark, data_dir)
        .filter(is_last_day)
        .first()
        .n_views_prev_week
        == 21
    )
    assert (
        kpis.country_week_over_week(spark, data_dir)
        .filter(is_last_day)
        .first()
        .n_views_prev_week
        == 22
    )

"""Daily report jobs. Each writes its messages, attachment and chart data to ``out_dir``.

A report covers the latest complete day with data, which is yesterday unless the logs are delayed.
The caller is responsible for sending the files and rendering the charts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.operators import audience, kpis, posts, reports
from tallywick.periods import DAY, Period, filter_period
from tallywick.plans.defaults import REPORT_DAYS, RUN_DATE, TOP_POSTS
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED, read_logs
from tallywick.sources.outputs import write_outputs
from tallywick.sources.schemas import BIGINT, columns

ATTACHMENT_NAME = "top{size}posts_{day}.csv"
ATTACHMENT_SCHEMA = columns(post_id=BIGINT, n_views=BIGINT, n_likes=BIGINT)


def all_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the feed, top posts and combined reports in one run, and return their metrics."""
    feed, messages = read_logs(spark, data_dir, Period.before(run_date, REPORT_DAYS))
    daily_kpis = materialize(audience.compute_app_kpis(feed, messages))
    day = daily_kpis.agg(F.max("day")).first()[0] or run_date - DAY
    stats = posts.post_stats(filter_period(feed, Period.ending(day)))
    ranking = materialize(posts.rank_top_posts(stats, TOP_POSTS))
    top_posts_message = reports.format_top_posts_report(ranking)
    write_outputs(
        output_folder(spark, out_dir, "all_reports"),
        {
            "feed_report.html": reports.format_feed_report(daily_kpis),
            "top_posts_report.html": top_posts_message,
            "combined_report.html": reports.format_combined_report(
                daily_kpis, with_feed=True
            ),
            _attachment_name(day): reports.build_top_posts_attachment(ranking),
            "feed_chart.parquet": reports.feed_chart(daily_kpis),
            "user_type_chart.parquet": reports.user_type_chart(daily_kpis),
            "messenger_chart.parquet": reports.messenger_chart(daily_kpis),
        },
    )
    return (
        kpis.latest_days(daily_kpis, 1)
        .join(top_posts_message, "day", "left")
        .select(
            "day",
            F.col("n_users").alias("feed_dau"),
            F.col("n_views").alias("views"),
            F.col("n_likes").alias("likes"),
            "ctr",
            F.coalesce("top_posts", F.lit("")).alias("top_posts"),
            "messenger_dau",
            "messages",
            *audience.OVERLAP_METRICS,
        )
    )


def feed_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the feed report and its week-over-week chart data; return the metrics and text."""
    feed = FEED.read(spark, data_dir, Period.before(run_date, REPORT_DAYS))
    daily_kpis = materialize(kpis.feed_kpis(feed))
    message = reports.format_feed_report(daily_kpis)
    chart = kpis.compare_with_previous_week(daily_kpis)
    folder = output_folder(spark, out_dir, "feed_report")
    write_outputs(folder, {"feed_report.html": message, "feed_chart.parquet": chart})
    return message


def top_posts_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a message listing yesterday's three most viewed posts, with the top 20 attached."""
    stats = materialize(
        posts.post_stats(FEED.read(spark, data_dir, Period.before(run_date)))
    )
    ranking = posts.rank_top_posts(stats, TOP_POSTS)
    message = reports.format_top_posts_report(ranking)
    write_outputs(
        output_folder(spark, out_dir, "top_posts_report"),
        {
            "top_posts_report.html": message,
            _attachment_name(run_date - DAY): reports.build_top_posts_attachment(
                ranking
            ),
        },
    )
    return stats.groupBy("day").agg(F.count("*").alias("n_posts")).join(message, "day")


def combined_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the combined audience and messenger report; return the metrics and text."""
    logs = read_logs(spark, data_dir, Period.before(run_date, REPORT_DAYS))
    feed_columns = ("has_feed", *kpis.FEED_KPI_COLUMNS)
    daily_kpis = materialize(audience.compute_app_kpis(*logs).drop(*feed_columns))
    message = reports.format_combined_report(daily_kpis)
    write_outputs(
        output_folder(spark, out_dir, "combined_report"),
        {
            "combined_report.html": message,
            "user_type_chart.parquet": reports.user_type_chart(daily_kpis),
            "messenger_chart.parquet": reports.messenger_chart(daily_kpis),
        },
    )
    return message


def top_posts_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export yesterday's 20 most viewed posts to a single dated CSV file, and read it back."""
    day = run_date - DAY
    stats = posts.post_stats(FEED.read(spark, data_dir, Period.ending(day)))
    folder = output_folder(spark, out_dir, "top_posts_export")
    name = _attachment_name(day)
    write_outputs(
        folder,
        {
            name: reports.build_top_posts_attachment(
                posts.rank_top_posts(stats, TOP_POSTS)
            )
        },
    )
    exported = spark.read.csv(
        folder.path_of(name), ATTACHMENT_SCHEMA, header=True, mode="FAILFAST"
    )
    ranked = posts.rank_top_posts(exported.withColumn("day", F.lit(day)), TOP_POSTS)
    return ranked.select("position", *ATTACHMENT_SCHEMA.names)


def _attachment_name(day: date) -> str:
    return ATTACHMENT_NAME.format(size=TOP_POSTS, day=day)

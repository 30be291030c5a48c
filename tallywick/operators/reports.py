"""Build the text and chart series of the daily reports from daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.text import fill_template, concat_ordered, format_percent
from tallywick.operators.audience import OVERLAP_METRICS
from tallywick.operators.kpis import (
    FEED_KPI_COLUMNS,
    DAYS_PER_WEEK,
    compare_with_previous_week,
    latest_days,
)

# Subscriber message templates, in the HTML subset that chat apps support. Placeholders name columns.
FEED_REPORT_TEMPLATE = """\
<b>Feed service</b> report for <u>yesterday</u> ({day}):
DAU = {n_users}
Number of views = {n_views}
Number of likes = {n_likes}
CTR = {percent}"""

TOP_POST_ITEM_TEMPLATE = "{post_id} ({n_views} views)"

TOP_POSTS_REPORT_TEMPLATE = """\
<b>Top{named} viewed posts</b> in Feed for <u>yesterday</u> ({day}) are: {top_posts}.
Please see the full report on posts in the attachment."""

COMBINED_REPORT_TEMPLATE = """\
<b>Combined report</b> for yesterday ({day}):
DAU of the app = {total_dau}, among which {messenger_only} used messenger only, \
{feed_only} used feed only and {both_services} used both.
{feed_section}<b>Messenger app</b>
DAU = {messenger_dau}, messages sent = {messages}
To get detailed updates on <i>Feed service</i> please subscribe for the respective report."""

COMBINED_FEED_SECTION_TEMPLATE = """\
<b>Feed app</b>
DAU = {n_users}, total views = {n_views}, total likes = {n_likes}
"""


def format_feed_report(daily_df: DataFrame) -> DataFrame:
    """Return the latest day of a daily feed series, with the rendered report as ``text``."""
    ctr_percent = F.coalesce(
        format_percent(F.col("n_likes"), F.col("n_views"), 1), F.lit("n/a")
    )
    text = fill_template(FEED_REPORT_TEMPLATE, percent=ctr_percent)
    return latest_days(daily_df, 1).select("day", *FEED_KPI_COLUMNS, text.alias("text"))


def format_top_posts_report(ranking_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's first ``top_n`` posts as ``top_posts`` and the rendered report as ``text``."""
    top_posts = concat_ordered(fill_template(TOP_POST_ITEM_TEMPLATE), F.col("position"))
    return (
        ranking_df.filter(F.col("position") <= top_n)
        .groupBy("day")
        .agg(top_posts.alias("top_posts"))
        .withColumn(
            "text", fill_template(TOP_POSTS_REPORT_TEMPLATE, named=F.lit(top_n))
        )
    )


def build_top_posts_attachment(ranking_df: DataFrame) -> DataFrame:
    """Return the attachment rows for a small, single-day ranking, sorted in one partition."""
    sorted_df = ranking_df.repartition(1).sortWithinPartitions("position")
    return sorted_df.select("post_id", "n_views", "n_likes")


def format_combined_report(
    app_daily_df: DataFrame, with_feed: bool = False
) -> DataFrame:
    """Return the latest day of the app-wide series, with the rendered report as ``text``."""
    feed_section = (
        fill_template(COMBINED_FEED_SECTION_TEMPLATE) if with_feed else F.lit("")
    )
    text = fill_template(COMBINED_REPORT_TEMPLATE, feed_section=feed_section)
    metric_cols = [*OVERLAP_METRICS, "messenger_dau", "messages"]
    return latest_days(app_daily_df, 1).select("day", *metric_cols, text.alias("text"))


def feed_chart(app_daily_df: DataFrame) -> DataFrame:
    """Return KPIs for the last seven days with feed data, along with the previous week's values."""
    return compare_with_previous_week(
        app_daily_df.filter("has_feed").select("day", *FEED_KPI_COLUMNS)
    )


def user_type_chart(app_daily_df: DataFrame) -> DataFrame:
    """Return user counts by type for the last seven days with active users."""
    return latest_days(app_daily_df.filter("total_dau > 0"), DAYS_PER_WEEK).select(
        "day", *OVERLAP_METRICS
    )


def messenger_chart(app_daily_df: DataFrame) -> DataFrame:
    """Return sender and message counts for the last seven days with messages."""
    active_days_df = app_daily_df.filter("messages > 0")
    return latest_days(active_days_df, DAYS_PER_WEEK).select(
        "day", "messenger_dau", "messages"
    )

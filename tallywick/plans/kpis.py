"""Daily KPI jobs for the feed, the messenger and their audience."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators import audience, kpis, posts, retention
from tallywick.periods import Period
from tallywick.plans.defaults import EXPERIMENT_WEEK, REPORT_DAYS, RUN_DATE, TOP_POSTS
from tallywick.sources.inputs import FEED, MESSAGES, read_logs
from tallywick.sources.queries import run_query

TWO_COUNTRIES_QUERY = """
    SELECT day,
           country,
           count(DISTINCT user_id) AS n_users,
           count_if(action = 'view') AS n_views,
           count_if(action = 'like') AS n_likes,
           try_divide(n_likes, n_views) AS ctr
    FROM feed
    WHERE day BETWEEN :first_day AND :last_day
      AND country IN (:country, :other_country)
    GROUP BY day, country
"""
TWO_COUNTRIES = {
    "first_day": date(2024, 1, 16),
    "last_day": date(2024, 1, 29),
    "country": "Veldoria",
    "other_country": "Côte d'Ambrel",
}


def feed_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Compute daily active users, views, likes and CTR for the last ``days`` complete days."""
    return kpis.feed_kpis(FEED.read(spark, data_dir, Period.before(run_date, days)))


def feed_week_over_week(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare feed KPIs for the last seven days with data to their values seven rows earlier."""
    return kpis.compare_with_previous_week(
        feed_daily_kpis(spark, data_dir, run_date=run_date)
    )


def country_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily feed KPIs per country with the same weekday of the previous week."""
    daily_kpis = kpis.feed_kpis(FEED.read(spark, data_dir), ["country"])
    return kpis.join_previous_week_kpis(daily_kpis, ["country"])


def feed_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily feed KPIs by OS, source and country, with subtotals for dashboards."""
    return kpis.feed_cube(FEED.read(spark, data_dir))


def parameterised_feed_query(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query against the ``feed`` table, binding its ``:name`` parameters.

    The table has the log's columns plus ``day``. Filtering on ``day`` enables partition pruning if
    the log is partitioned by day. The default query returns daily KPIs for two countries. An
    unbound parameter raises an error.
    """
    if parameters is None:
        parameters = TWO_COUNTRIES if query is None else {}
    feed = FEED.read(spark, data_dir)
    if "day" not in feed.columns:
        feed = feed.withColumn("day", F.to_date("ts"))
    return run_query(spark, query or TWO_COUNTRIES_QUERY, parameters, feed=feed)


def post_daily_stats(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count yesterday's views and likes per post."""
    return posts.post_stats(FEED.read(spark, data_dir, Period.before(run_date))).drop(
        "day"
    )


def top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    size: int = TOP_POSTS,
) -> DataFrame:
    """Return yesterday's most viewed posts with their rank."""
    stats = posts.post_stats(FEED.read(spark, data_dir, Period.before(run_date)))
    return posts.rank_top_posts(stats, size).select(
        "position", "post_id", "n_views", "n_likes"
    )


def top_posts_by_day_and_country(
    spark: SparkSession, data_dir: str, *, size: int = TOP_POSTS
) -> DataFrame:
    """Return the most viewed posts per day and country, with their distinct viewer counts."""
    return posts.rank_top_posts_with_reach(
        FEED.read(spark, data_dir), size, ["country"]
    )


def messenger_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Count daily messages and distinct senders for the last ``days`` complete days."""
    return kpis.messenger_kpis(
        MESSAGES.read(spark, data_dir, Period.before(run_date, days))
    )


def user_day_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Segment users by the services they used on each of the last ``days`` complete days."""
    return audience.classify_users(
        *read_logs(spark, data_dir, Period.before(run_date, days))
    )


def audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Count daily active users by segment: feed only, messenger only and both."""
    return audience.compute_service_overlap(
        *read_logs(spark, data_dir, Period.before(run_date, days))
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling active user counts per day, for each service and the whole app."""
    return audience.count_rolling_users(*read_logs(spark, data_dir), windows)


def distinct_users(
    spark: SparkSession, data_dir: str, *, period: Period = EXPERIMENT_WEEK
) -> DataFrame:
    """Return the distinct users with any feed activity during ``period``."""
    return audience.active_users(FEED.read(spark, data_dir, period))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users, by service and source."""
    return retention.retention(*read_logs(spark, data_dir))

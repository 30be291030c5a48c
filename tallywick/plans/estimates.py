"""Approximate metrics for audiences where exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import sketches, summaries
from tallywick.periods import Period
from tallywick.plans.defaults import EXPERIMENT_WEEK
from tallywick.plans.metrics import user_ctr
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED, read_logs
from tallywick.sources.schemas import BIGINT, BINARY, DATE, TEXT, columns
from tallywick.sources.tables import SummaryTable

USER_SKETCHES = columns(day=DATE, country=TEXT, n_rows=BIGINT, sketch=BINARY)


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    windows: Sequence[int] = (1, 7),
    out_dir: str | None = None,
) -> DataFrame:
    """Store a compact sketch per day and country, and estimate daily and weekly active users.

    Sketches from earlier runs are retained, so a daily run only needs to read the recent
    ``period``.
    """
    folder = output_folder(spark, out_dir, "active_users")
    sketch_table = SummaryTable(folder / "user_sketches", USER_SKETCHES)
    feed_df = FEED.read(spark, data_dir, period)
    sketch_table.overwrite_days(sketches.daily_user_sketches(feed_df, ["country"]))
    return sketches.estimate_rolling_users(sketch_table.read(), ["country"], windows)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily users of one or both services without a user-level join."""
    return sketches.estimate_overlap(*read_logs(spark, data_dir))


def approx_ctr_quartiles(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXPERIMENT_WEEK,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate the click-through rate quartiles of each group without a full sort."""
    ctr_df = user_ctr(spark, data_dir, period=period).withColumnRenamed("ctr", "value")
    return summaries.estimate_quartiles(ctr_df, ["exp_group"], rank_error)


def approx_top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find posts with at least ``min_share`` of a day's views, without counting every post."""
    return sketches.estimate_heavy_hitter_posts(
        FEED.read(spark, data_dir), min_share, tolerance
    )

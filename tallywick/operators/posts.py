"""Per-post view and like counts, and top-post rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.execution import broadcast_if_small, materialize
from tallywick.functions.actions import count_likes, count_views, is_view
from tallywick.functions.labels import or_unknown
from tallywick.periods import with_day


def post_counts(feed_df: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Count views and likes per group for each post that appears in the feed log."""
    return (
        feed_df.filter(F.col("post_id").isNotNull())
        .groupBy(*group_cols, "post_id")
        .agg(count_views().alias("n_views"), count_likes().alias("n_likes"))
    )


def post_stats(feed_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count views and likes by post, day and the string columns ``group_cols``."""
    return post_counts(with_day(feed_df), ["day", *map(or_unknown, group_cols)])


def rank_top_posts(
    stats_df: DataFrame, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` most viewed posts per day and group, with a 1-based ``position``.

    Ties are broken by the smaller id. Spark limits each task's rows to ``top_n`` per group before
    the shuffle, so a skewed group does not overload a single task.
    """
    rank_window = Window.partitionBy("day", *group_cols).orderBy(
        F.desc("n_views"), "post_id"
    )
    ranked_df = stats_df.withColumn("position", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("position") <= top_n)


def rank_top_posts_with_reach(
    feed_df: DataFrame, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank posts that have views and add their distinct viewer count as ``n_viewers``.

    Viewers are counted in a second scan and only for the top posts. Counting them for all posts
    would shuffle nearly every row of the log.
    """
    join_keys = ["day", *group_cols, "post_id"]
    top_posts_df = materialize(
        rank_top_posts(
            post_stats(feed_df, group_cols).filter("n_views > 0"), top_n, group_cols
        )
    )
    reach_df = (
        with_day(feed_df)
        .filter(is_view())
        .select("day", *map(or_unknown, group_cols), "post_id", "user_id")
        .join(
            broadcast_if_small(top_posts_df.select(*join_keys)), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(F.count_distinct("user_id").alias("n_viewers"))
    )
    output_cols = ["position", "post_id", "n_views", "n_likes", "n_viewers"]
    return top_posts_df.join(reach_df, join_keys).select(
        "day", *group_cols, *output_cols
    )

"""Streaming jobs that incrementally update daily metrics.

Rows count toward their event date no matter how late they arrive, so results are independent of
row order and batch boundaries. The trade-off is on-disk state that grows with each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.operators import posts, rollups
from tallywick.operators.audience import (
    union_logs,
    drop_null_users,
    overlap_from_counts,
)
from tallywick.operators.kpis import with_ctr
from tallywick.operators.shaping import sum_by
from tallywick.operators.slots import FEED_METRICS
from tallywick.operators.tallies import feed_metric_entries, metric_totals
from tallywick.periods import with_day
from tallywick.plans.defaults import TOP_POSTS
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import FEED, stream_logs
from tallywick.sources.ledgers import MicroBatchStore
from tallywick.sources.schemas import DAILY_REPORT, DATE, columns
from tallywick.streaming.runner import DailyResults, maintain_daily_results, run_stream
from tallywick.streaming.state import (
    flag_first_matches,
    deduplicate_members,
    with_batch_stage,
)

# Users are hash-sharded within each day, so a batch reads only the shards containing its users.
USER_SHARDS = 1024


def stream_feed_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the feed's daily users, views, likes and click-through rate."""
    feed_df = with_day(FEED.stream(spark, data_dir, files_per_batch))
    new_members_df = deduplicate_members(
        feed_metric_entries(with_batch_stage(feed_df), ["day"]), ["day"]
    )

    def sum_increments(batch_df: DataFrame) -> DataFrame:
        return sum_by(batch_df, ["day", "metric"], ["gain"])

    def compute_kpis(increments_df: DataFrame) -> DataFrame:
        return with_ctr(metric_totals(increments_df, ["day"], FEED_METRICS))

    folder = output_folder(spark, out_dir, "feed_kpis_stream")
    return maintain_daily_results(
        new_members_df, folder, sum_increments, compute_kpis, every
    )


def stream_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily counts of users of the feed only, the messenger only and both.

    Users can move between segments, but distinct user counts for each service and for the whole
    app never decrease. The job tracks those three counts and derives the segments from them.
    """
    logs = stream_logs(spark, data_dir, files_per_batch)
    events_df = union_logs(*(with_day(drop_null_users(log_df)) for log_df in logs))
    is_feed = F.col("service") == "feed"
    scopes = {"feed": is_feed, "messenger": ~is_feed, "app": F.lit(True)}
    first_seen_df = flag_first_matches(events_df, ["day", "user_id"], scopes)

    def count_first_seen_users(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("day").agg(
            *(F.count_if(scope).alias(scope) for scope in scopes)
        )

    def compute_overlap(increments_df: DataFrame) -> DataFrame:
        return increments_df.groupBy("day").agg(
            *overlap_from_counts(*map(F.sum, scopes))
        )

    folder = output_folder(spark, out_dir, "audience_stream")
    return maintain_daily_results(
        first_seen_df, folder, count_first_seen_users, compute_overlap, every
    )


def stream_top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = TOP_POSTS,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the ranking of each day's most viewed posts.

    The state store holds counts for every post, and each batch records only the top N of the posts
    it updated. Counts never decrease, so any post in the overall top N was also in the top N of
    the batch that last updated it.
    """
    feed_df = with_day(FEED.stream(spark, data_dir, files_per_batch))

    def select_top_posts(stats_df: DataFrame) -> DataFrame:
        ranked_df = posts.rank_top_posts(stats_df, size)
        return ranked_df.select("day", "position", "post_id", "n_views", "n_likes")

    def merge_top_posts(candidates_df: DataFrame) -> DataFrame:
        latest_counts = F.max("n_views").alias("n_views"), F.max("n_likes").alias(
            "n_likes"
        )
        return select_top_posts(
            candidates_df.groupBy("day", "post_id").agg(*latest_counts)
        )

    folder = output_folder(spark, out_dir, "top_posts_stream")
    return maintain_daily_results(
        posts.post_counts(feed_df, ["day"]),
        folder,
        select_top_posts,
        merge_top_posts,
        every,
    )


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the report by gender, age and OS, as an alternative to the nightly load.

    A user's first message brings all their earlier feed rows for that day into the report, so
    per-user counts are persisted. Each batch looks up its own users and applies the delta between
    their previous and current contributions to the report slices.
    """
    required_columns = (
        "service",
        "ts",
        "user_id",
        "receiver_id",
        "action",
        *rollups.PROFILE_DIMENSIONS,
    )
    rows = union_logs(*stream_logs(spark, data_dir, files_per_batch)).select(
        *required_columns
    )

    def sum_by_slice(deltas_df: DataFrame) -> DataFrame:
        return sum_by(deltas_df, rollups.SLICE_KEY, rollups.COUNT_COLUMNS)

    folder = output_folder(spark, out_dir, "daily_report_stream")
    user_store = MicroBatchStore(
        folder / "users", _aggregate_user_counts(rows).schema, _merge_user_counts
    )
    results = DailyResults(
        folder, columns(*DAILY_REPORT, day=DATE), sum_by_slice, days_later=1
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(_aggregate_user_counts(batch_df))
        existing_df = materialize(
            user_store.read_near(new_df).join(new_df, ["day", "user_id"], "left_semi")
        )
        retractions_df = _aggregate_report_slices(existing_df).withColumns(
            {name: -F.col(name) for name in rollups.COUNT_COLUMNS}
        )
        deltas_df = sum_by_slice(
            _aggregate_report_slices(existing_df.unionByName(new_df)).unionByName(
                retractions_df
            )
        )
        # Write deltas first: if a replayed batch finds its user counts, its deltas are stored too.
        results.add(batch_id, deltas_df.withColumn("day", F.date_sub("date", 1)))
        user_store.record(batch_id, new_df)

    run_stream(rows, folder, process_batch, every)
    return results.table.read()


def _aggregate_user_counts(rows: DataFrame) -> DataFrame:
    """Aggregate each service's activity by day, user and profile, and add the user's shard."""
    feed_df = rows.filter("service = 'feed'")
    messages_df = rows.filter("service != 'feed'")
    counts = union_logs(
        rollups.feed_activity(feed_df), rollups.message_activity(messages_df)
    )
    return counts.withColumn("cell", F.pmod(F.hash("user_id"), F.lit(USER_SHARDS)))


def _merge_user_counts(counts: DataFrame) -> DataFrame:
    return sum_by(
        counts, counts.drop(*rollups.COUNT_COLUMNS).columns, rollups.COUNT_COLUMNS
    )


def _aggregate_report_slices(counts: DataFrame) -> DataFrame:
    user_keys = ["day", "user_id"]
    is_feed = F.col("service") == "feed"
    feed_df = sum_by(
        counts.filter(is_feed),
        [*user_keys, *rollups.PROFILE_DIMENSIONS],
        rollups.FEED_COUNT_COLUMNS,
    )
    messages_df = sum_by(
        counts.filter(~is_feed), user_keys, rollups.MESSAGE_COUNT_COLUMNS
    )
    return rollups.aggregate_by_dimension(rollups.join_activity(feed_df, messages_df))

"""Assignment of users to the test or control arm of one or more comparisons.

Arm assignment adds an ``is_test`` column. With multiple comparisons, it also adds the comparison
key columns and duplicates each row once per comparison it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.execution import join_group_summary, broadcast_if_small
from tallywick.operators.rollups import FEED_COUNT_COLUMNS
from tallywick.operators.shaping import sum_by, cross_join_values
from tallywick.operators.units import experiment_units, filter_groups
from tallywick.periods import Period, with_day, filter_period

PAIR_KEY_COLUMNS = ("test_group", "control_group")


def assign_arms(df: DataFrame, test_group: int, control_group: int) -> DataFrame:
    """Filter to the test and control groups, which must differ, and add ``is_test``."""
    if test_group == control_group:
        raise ValueError(f"Group {test_group} cannot be compared with itself.")
    is_test = F.col("exp_group") == test_group
    return filter_groups(df, [test_group, control_group]).withColumn("is_test", is_test)


def build_ctr_samples(
    units: DataFrame, test_group: int, control_group: int
) -> DataFrame:
    """Return the units of both groups, with click-through rate as the ``value`` to compare."""
    return assign_arms(units, test_group, control_group).withColumnRenamed(
        "ctr", "value"
    )


def cross_join_pairs(df: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Cross join ``df`` with a small, deduplicated list of ``(test_group, control_group)`` pairs."""
    pair_structs = [
        F.struct(*map(F.lit, pair)) for pair in dict.fromkeys(map(tuple, pairs))
    ]
    return df.select("*", F.inline(F.array(*pair_structs)).alias(*PAIR_KEY_COLUMNS))


def join_group_pairs(df: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Join each row to every ``(test_group, control_group)`` pair that contains its group."""
    group = F.col("exp_group")
    paired_df = cross_join_pairs(df, pairs).filter(
        group.isin(*map(F.col, PAIR_KEY_COLUMNS))
    )
    return paired_df.withColumn("is_test", group == F.col("test_group"))


def join_all_group_pairs(df: DataFrame) -> DataFrame:
    """Build all pairwise group comparisons, with the higher group as ``group_a`` and test arm."""
    group = F.col("exp_group")
    other_group = F.col("other")
    return (
        join_group_summary(df, df.agg(F.collect_set(group).alias("groups")))
        .withColumn("other", F.explode("groups"))
        .filter(other_group != group)
        .select(
            *df.columns,
            F.greatest(group, other_group).alias("group_a"),
            F.least(group, other_group).alias("group_b"),
            (group > other_group).alias("is_test"),
        )
    )


def join_experiments(df: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join batch or streaming rows to the experiments active for their ``exp_group`` and ``day``."""
    group = F.when(F.col("is_test"), F.col("test_group")).otherwise(
        F.col("control_group")
    )
    arms = cross_join_values(experiments, is_test=(True, False)).select(
        "experiment_id",
        "salt",
        "is_test",
        "start_date",
        "end_date",
        group.alias("exp_group"),
    )
    is_running = F.col("day").between(
        F.col("start_date"), F.coalesce("end_date", "day")
    )
    enrolled_df = df.join(broadcast_if_small(arms), "exp_group").filter(is_running)
    return enrolled_df.drop("start_date", "end_date")


def aggregate_experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Sum likes and views per experiment, arm and user in a single scan of the feed.

    The log is pre-aggregated to user-days before the join, so overlapping experiments do not
    fan out raw events.
    """
    user_days = experiment_units(
        with_day(_filter_to_experiment_span(feed, experiments)), ["day"]
    )
    unit_keys = ["experiment_id", "salt", "is_test", "user_id"]
    return sum_by(
        join_experiments(user_days, experiments), unit_keys, FEED_COUNT_COLUMNS
    )


def _filter_to_experiment_span(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Filter to the date range of all experiments, collected first to allow predicate pushdown."""
    effective_end_date = F.coalesce("end_date", F.lit(date.max))
    first_day, last_day = experiments.agg(
        F.min("start_date"), F.max(effective_end_date)
    ).first()
    if first_day is None or last_day < first_day:
        return feed.limit(0)
    return filter_period(feed, Period(first_day, last_day))

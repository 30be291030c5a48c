"""Live monitoring of the configured experiments.

A user's rate changes with each of their events, so the test statistic is not additive across
batches. A histogram of users by (views, likes) is additive: each batch moves its users from their
old bin to their new one. The test is computed from that histogram, so a batch never has to read
users it does not update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.operators.comparisons import join_experiments
from tallywick.operators.rollups import FEED_COUNT_COLUMNS
from tallywick.operators.shaping import sum_by
from tallywick.operators.significance import (
    MEAN_COLUMNS,
    SAMPLE_SIZE_COLUMNS,
    WELCH_RESULT_COLUMNS,
    welch_test_from_counts,
)
from tallywick.operators.units import user_rates
from tallywick.periods import with_day
from tallywick.sources.folders import output_folder
from tallywick.sources.inputs import EXPERIMENTS, FEED
from tallywick.sources.ledgers import UpsertTable
from tallywick.sources.outputs import write_outputs
from tallywick.sources.schemas import BIGINT, BOOLEAN, columns
from tallywick.streaming.runner import run_stream

USER_HISTOGRAM = columns(
    experiment_id=BIGINT, is_test=BOOLEAN, views=BIGINT, likes=BIGINT, users=BIGINT
)

_SIDE = ("experiment_id", "is_test")
_RESULTS = "results.parquet"

# Per-batch counts are never read again; this retention guards against the clock moving backward.
_KEEP_BATCH_COUNTS = "1 hour"


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each experiment's sample sizes, mean rates and Welch's t-test.

    The experiment list is read at startup and applies to rows that arrive from then on.
    """
    experiments_df = EXPERIMENTS.read(spark, data_dir)
    enrolled_df = join_experiments(
        with_day(FEED.stream(spark, data_dir, files_per_batch)), experiments_df
    )
    folder = output_folder(spark, out_dir, "experiment_monitor")
    histogram = UpsertTable(
        folder / "user_histogram", USER_HISTOGRAM, _merge_histogram_deltas, remembered=1
    )

    def refresh_results() -> None:
        rates_df = histogram.read().withColumn("value", F.try_divide("likes", "views"))
        samples_df = rates_df.unionByName(
            experiments_df.select("experiment_id"), allowMissingColumns=True
        )
        results_df = welch_test_from_counts(samples_df, ["experiment_id"], "users")
        write_outputs(
            folder,
            {
                _RESULTS: results_df.select(
                    "experiment_id",
                    *SAMPLE_SIZE_COLUMNS,
                    *MEAN_COLUMNS,
                    *WELCH_RESULT_COLUMNS,
                )
            },
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already merged, or Spark will not commit its state.
        deltas_df = materialize(
            _merge_histogram_deltas(_compute_histogram_deltas(batch_df))
        )
        histogram.upsert(str(batch_id), deltas_df)
        refresh_results()

    run_stream(running_counts(enrolled_df), folder, process_batch, every)
    if not histogram.batches():
        refresh_results()
    return spark.read.parquet(folder.path_of(_RESULTS))


def running_counts(
    enrolled_df: DataFrame, keep_batch_counts: str = _KEEP_BATCH_COUNTS
) -> DataFrame:
    """Emit two rows per experiment unit in a micro-batch: its batch counts and its running totals.

    The totals row has a null ``batch_time``, so the watermark never evicts it.
    """
    batch_times = F.array(F.current_timestamp(), F.lit(None))
    exploded_df = enrolled_df.withColumn("scopes", batch_times).withColumn(
        "batch_time", F.explode("scopes")
    )
    return user_rates(
        exploded_df.withWatermark("batch_time", keep_batch_counts),
        [*_SIDE, "batch_time"],
    )


def _compute_histogram_deltas(counts: DataFrame) -> DataFrame:
    """Emit +1 for each unit's new histogram bin and -1 for its bin before the batch."""
    is_total = F.isnull("batch_time")
    new_counts = [F.sum(F.when(is_total, F.col(name))) for name in FEED_COUNT_COLUMNS]
    previous_counts = [
        F.sum(F.when(is_total, F.col(name)).otherwise(-F.col(name)))
        for name in FEED_COUNT_COLUMNS
    ]
    deltas = F.array(
        F.struct(*new_counts, F.lit(1)), F.struct(*previous_counts, F.lit(-1))
    ).alias("moves")
    return (
        counts.groupBy(*_SIDE, "user_id")
        .agg(deltas)
        .select(*_SIDE, F.inline("moves").alias(*FEED_COUNT_COLUMNS, "users"))
        .filter("views > 0")
    )


def _merge_histogram_deltas(histogram: DataFrame) -> DataFrame:
    return sum_by(histogram, [*_SIDE, *FEED_COUNT_COLUMNS], ["users"]).filter(
        "users != 0"
    )

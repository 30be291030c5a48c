"""Date ranges, 15-minute slots, and the corresponding filters for event logs.

Log timestamps are timezone-naive, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

DAY = timedelta(days=1)
SLOT_MINUTES = 15
SLOT = timedelta(minutes=SLOT_MINUTES)
SLOTS_PER_DAY = DAY // SLOT

# Spark's limit on the items ``approx_top_k`` can track. Only values that occur use memory.
_MOST_COUNTERS = 1_000_000


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"The period {self} ends before it starts.")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2024-01-15..2024-01-21``, or a single day."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def ending(cls, last: date, days: int = 1) -> Period:
        """Return the period of ``days`` days that ends on ``last``."""
        return cls(last - (days - 1) * DAY, last)

    @classmethod
    def before(cls, run_date: date, days: int = 1) -> Period:
        """Return the ``days`` complete days before ``run_date``; by default, the previous day."""
        return cls.ending(run_date - DAY, days)

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        ]


def last_complete_slot(now: datetime) -> datetime:
    """Return the start of the latest 15-minute slot that has ended as of ``now``."""
    return now - (now - datetime.min) % SLOT - SLOT


def filter_period(df: DataFrame, period: Period) -> DataFrame:
    """Filter to rows with ``ts`` in ``period``, pruning ``day`` partitions if there are any."""
    if "day" in df.columns:
        df = df.filter(F.col("day").between(period.first, period.last))
    return df.filter(
        _time_range_predicate(period.first, datetime.combine(period.last, time.max))
    )


def filter_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to rows with ``ts`` on one of ``days``, which need not be consecutive."""
    if not days:
        return df.limit(0)
    day = F.col("day") if "day" in df.columns else F.to_date("ts")
    return filter_period(df, Period(min(days), max(days))).filter(day.isin(*days))


def filter_experiment_periods(
    df: DataFrame, pre_period: Period, period: Period
) -> DataFrame:
    """Filter to rows in an experiment's ``pre_period`` or ``period``, with a ``day`` column."""
    if pre_period.last >= period.first:
        raise ValueError(
            f"The earlier period {pre_period} must end before {period} starts."
        )
    return with_day(filter_days(df, [*pre_period.days(), *period.days()]))


def filter_slots(df: DataFrame, slot_starts: Collection[datetime]) -> DataFrame:
    """Filter to rows with ``ts`` in one of the 15-minute slots beginning at ``slot_starts``."""
    predicates = [
        _time_range_predicate(start, start + SLOT - timedelta.resolution)
        for start in slot_starts
    ]
    return df.filter(" OR ".join(predicates))


def with_day(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and derive ``day``, unless already partitioned by it."""
    if "day" in df.columns:
        return df.filter("day IS NOT NULL")
    return df.filter("ts IS NOT NULL").withColumn("day", F.to_date("ts"))


def with_slot(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and add ``slot``, the start of the 15-minute window."""
    return df.withColumn("slot", F.window("ts", f"{SLOT_MINUTES} minutes").start)


def collect_distinct_days(rows: DataFrame, column: str = "day") -> set[date | None]:
    """Collect distinct dates to the driver. Their number depends on date range, not data volume."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def rows_per_day(
    rows: DataFrame, during: Callable[[DataFrame], None] | None = None
) -> dict[date | None, int]:
    """Return the row count for each ``day``.

    ``during`` is an optional action to run on the rows. Counts are observed while it runs, which
    avoids a second scan.
    """
    if during is not None:
        # Observations do not support grouping, but approx_top_k is exact with a counter per day.
        day_counts_expr = F.expr(
            f"approx_top_k(unix_date(day), {_MOST_COUNTERS}, {_MOST_COUNTERS})"
        )
        observation = Observation()
        during(
            rows.observe(
                observation,
                day_counts_expr.alias("sizes"),
                F.count("*").alias("n_rows"),
            )
        )
        row_counts = {
            DateType().fromInternal(day): count
            for day, count in observation.get["sizes"]
        }
        if sum(row_counts.values()) == observation.get["n_rows"]:
            return row_counts
    return dict(rows.groupBy("day").count().collect())


def _time_range_predicate(start: date, end: date) -> str:
    return f"ts BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"

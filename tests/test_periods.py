"""Tests for date periods, time slots and their DataFrame filters."""

from datetime import date

import pytest

from tallywick import periods
from tallywick.periods import (
    Period,
    filter_experiment_periods,
    filter_slots,
    last_complete_slot,
    filter_days,
    rows_per_day,
    with_slot,
    filter_period,
)
from tests.builders import at, make_df


def collect_timestamps(df):
    return sorted(str(ts) for (ts,) in df.select("ts").collect())


def make_log_df(spark, *timestamps):
    return make_df(spark, "ts timestamp_ntz", [(at(ts),) for ts in timestamps])


def test_period_before_excludes_run_date():
    assert Period.before(date(2024, 3, 1), 14) == Period.parse("2024-02-16..2024-02-29")
    assert Period.before(date(2024, 3, 1)).days() == [date(2024, 2, 29)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period.parse("2024-01-02..2024-01-01")


@pytest.mark.parametrize(
    ("now", "slot"),
    [
        ("2024-01-30 12:20", "2024-01-30 12:00"),
        ("2024-01-30 12:15", "2024-01-30 12:00"),
        ("2024-01-30 12:14:59.999999", "2024-01-30 11:45"),
        ("2024-01-30 00:05", "2024-01-29 23:45"),
    ],
)
def test_last_complete_slot(now, slot):
    assert last_complete_slot(at(now)) == at(slot)


def test_filter_period_includes_full_start_and_end_dates(spark):
    in_range = ["2024-01-15 00:00:00", "2024-01-21 23:59:59.999999"]
    log_df = make_log_df(
        spark, "2024-01-14 23:59:59.999999", *in_range, "2024-01-22", None
    )
    assert (
        collect_timestamps(
            filter_period(log_df, Period.parse("2024-01-15..2024-01-21"))
        )
        == in_range
    )


def test_filter_days_accepts_non_contiguous_dates(spark):
    log_df = make_log_df(spark, "2024-01-01", "2024-01-02", "2024-01-03")
    assert filter_days(log_df, {date(2024, 1, 1), date(2024, 1, 3)}).count() == 2
    assert filter_days(log_df, set()).count() == 0


def test_rejects_pre_period_overlapping_experiment(spark):
    overlapping_periods = Period.parse("2024-01-08..2024-01-15"), Period.parse(
        "2024-01-15..2024-01-21"
    )
    with pytest.raises(ValueError, match="must end before"):
        filter_experiment_periods(make_log_df(spark), *overlapping_periods)


def test_filter_slots_includes_start_and_excludes_end(spark):
    in_range = ["2024-01-29 12:00:00", "2024-01-30 12:14:59.999999"]
    log_df = make_log_df(
        spark, "2024-01-28 12:00", *in_range, "2024-01-30 12:15", "2024-01-31 12:00"
    )
    assert (
        collect_timestamps(
            filter_slots(log_df, [at("2024-01-30 12:00"), at("2024-01-29 12:00")])
        )
        == in_range
    )


def test_with_slot_floors_pre_epoch_timestamps(spark):
    (row,) = with_slot(make_log_df(spark, "1969-12-31 23:59:59.5", None)).collect()
    assert row.slot == at("1969-12-31 23:45")


@pytest.mark.parametrize("n_days", [0, 4, 20])
def test_rows_per_day_is_exact_for_any_number_of_days(
    spark, tmp_path, monkeypatch, n_days
):
    monkeypatch.setattr(periods, "_MOST_COUNTERS", 4)
    days = [None, *(date(2024, 1, day) for day in range(1, 20))][:n_days]
    row_counts = {day: count for count, day in enumerate(days, start=1)}
    df = make_df(
        spark, "day date", [(day,) for day in days for _ in range(row_counts[day])]
    )
    assert (
        rows_per_day(
            df, lambda observed_df: observed_df.write.parquet(str(tmp_path), "append")
        )
        == row_counts
    )
    assert spark.read.parquet(str(tmp_path)).count() == sum(row_counts.values())

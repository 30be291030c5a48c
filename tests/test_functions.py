"""Test column functions against closed-form results and pure Python references."""

import hashlib
import math
from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallywick.functions import distributions, hashing, labels, parsing, text, times
from tallywick.sources.schemas import BIGINT, TIMESTAMP_NTZ, INT
from tests.builders import make_df


def evaluate_column(spark, schema, rows, column):
    return [value for (value,) in make_df(spark, schema, rows).select(column).collect()]


def test_student_p_value_matches_closed_forms(spark):
    cases = {
        (1.0, 1.0): 0.5,
        (-2.0, 2.0): 1 - 2 / math.sqrt(6),
        (1.5, 37.3): 0.142031998,
        (0.0, 5.0): 1.0,
        (1e6, 1.0): 2 / math.pi * 1e-6,
        (1.96, 1e12): math.erfc(1.96 / math.sqrt(2)),
    }
    null_cases = [(None, 3.0), (1.0, None)]
    p_value = distributions.student_p_value(F.col("t"), F.col("df"))
    actual = evaluate_column(
        spark, "t double, df double", [*cases, *null_cases], p_value
    )
    assert actual[:-2] == pytest.approx(list(cases.values()), rel=1e-8)
    assert actual[-2:] == [None, None]


@pytest.mark.parametrize("t", [0.1, 2.0, 12.0])
def test_student_p_value_is_continuous_at_approximation_cutoff(spark, t):
    p_value = distributions.student_p_value(F.lit(t), F.col("df"))
    below, above = evaluate_column(spark, "df double", [(1e6,), (1e6 + 1e-3,)], p_value)
    assert below == pytest.approx(above, rel=1e-8, abs=0)


def test_normal_p_value(spark):
    p_value = distributions.normal_p_value(F.col("z"))
    actual = evaluate_column(
        spark, "z double", [(1.96,), (20.0,), (-0.3,), (None,)], p_value
    )
    expected = [0.049995790, math.erfc(20 / math.sqrt(2)), 1.0]
    assert actual[:-1] == pytest.approx(expected, rel=1e-7, abs=0)
    assert actual[-1] is None


@pytest.mark.parametrize("buckets", [1, 2, 7, 64, 100, 2**31 - 1])
def test_salted_bucket_uses_full_md5_digest(spark, buckets):
    ids = [*range(-20, 200), 2**63 - 1, -(2**63)]
    bucket = hashing.salted_bucket(F.col("id"), F.lit("sål"), buckets)
    digests = (hashlib.md5(f"{id_}-sål".encode()).digest() for id_ in ids)
    expected = [int.from_bytes(digest) % buckets for digest in digests]
    assert (
        evaluate_column(spark, "id bigint", [(id_,) for id_ in ids], bucket) == expected
    )


def test_salted_bucket_rejects_too_many_buckets(spark):
    with pytest.raises(ValueError, match="buckets"):
        hashing.salted_bucket(F.col("id"), F.lit("salt"), 2**31)


def test_poisson_weights_match_expected_frequencies(spark):
    size = 2_000_000
    weight = hashing.poisson_weight(F.xxhash64("id"))
    counts = dict(spark.range(size).groupBy(weight).count().collect())
    for k in range(8):
        expected = size / math.e / math.factorial(k)
        assert abs(counts[k] - expected) < 5 * math.sqrt(expected)


@pytest.mark.parametrize("digits", [1, 2])
def test_format_percent_rounds_half_to_even(spark, digits):
    pairs = [
        *product(range(-30, 300), [3, 7, 400, 2000, 20_000]),
        (10**17 + 1, 3 * 10**17),
    ]
    percent = text.format_percent(F.col("part"), F.col("whole"), digits)
    rounded = (
        round(Fraction(100 * numerator, denominator), digits)
        for numerator, denominator in pairs
    )
    expected = [f"{float(value):.{digits}f}%" for value in rounded]
    actual = evaluate_column(
        spark, "part bigint, whole bigint", [*pairs, (1, 0)], percent
    )
    assert actual == [*expected, None]


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    rendered = text.fill_template("{n}% at {link}", link=F.lit("{n}%s"))
    assert evaluate_column(spark, "n int", [(5,)], rendered) == ["5% at {n}%s"]


def test_age_band_boundaries(spark):
    ages = [(age,) for age in (-1, 24, 25, 34, 35, None)]
    bands = evaluate_column(spark, "age int", ages, labels.age_band(F.col("age")))
    assert bands == ["25-", "25-", "25-35", "25-35", "35+", "35+"]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "readable", "damaged"),
    [
        (
            INT,
            {"-2147483648": -(2**31), "0" * 30 + "7": 7, "-0": 0},
            ["2147483648", "+1", "-", ""],
        ),
        (
            BIGINT,
            {"9223372036854775807": 2**63 - 1},
            ["9" * 19, " 1", "1\r", "1\n", "1.0", "١"],
        ),
        (
            TIMESTAMP_NTZ,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2023-02-29 00:00:00",
                "2024-01-31 24:00:00",
                "2024-01-31 23:59:60",
                "2024-01-31",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, damaged):
    rows = [(raw_value,) for raw_value in [*readable, *damaged]]
    actual = evaluate_column(
        spark, "text string", rows, parsing.parse_field(F.col("text"), kind)
    )
    assert actual == [*readable.values(), *[None] * len(damaged)]


def test_wall_clock_time_is_preserved_in_dst_gap(spark):
    dst_gap_ts = times.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 15))
    time_fields = F.struct(
        times.format_hour_minute(dst_gap_ts), times.minute_of_day(dst_gap_ts)
    )
    assert evaluate_column(spark, "id int", [(0,)], time_fields) == [("02:15", 135)]

"""Sigma bands around the mean of integer counts, evaluated in exact arithmetic.

A baseline has three columns: ``n`` (count), ``total`` (sum) and ``squares`` (sum of squares).
Small counts often fall exactly on a band boundary, where rounding error in a square root would
decide the outcome, so the comparison is squared and cross-multiplied instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Bands:
    """Minor and major alert thresholds, in standard deviations from the mean."""

    minor: float = 0.2
    major: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.minor <= self.major:
            raise ValueError(
                f"Bands need 0 <= minor <= major, not {self.minor} and {self.major}."
            )


def baseline_aggregates(value: Column) -> dict[str, Column]:
    """Return the baseline aggregates over non-null values, keyed by column name."""
    decimal_value = value.cast(_EXACT_DECIMAL_TYPE)
    return {
        "n": F.count(value),
        "total": F.sum(decimal_value),
        "squares": F.sum(decimal_value * decimal_value),
    }


def baseline_mean() -> Column:
    """Return the baseline mean, or null for an empty baseline."""
    return F.try_divide(F.col("total").cast("double"), "n")


def baseline_std() -> Column:
    """Return the baseline sample standard deviation, or null for fewer than two values."""
    return F.sqrt(
        F.try_divide(_scaled_variance().cast("double"), F.expr("n * (n - 1)"))
    )


def scaled_deviation() -> Column:
    """Return ``n * (value - mean)``, which is always an integer."""
    return F.expr("n * value - total")


def is_outlier(sigmas: float) -> Column:
    """Return whether ``value`` is strictly more than ``sigmas`` standard deviations from the mean.

    The result is false for a baseline of fewer than two values, and null for a null ``value``.
    """
    sigmas_sq = Fraction(str(sigmas)) ** 2
    deviation, n = scaled_deviation(), F.col("n")
    return (
        deviation * deviation * (n - 1) * sigmas_sq.denominator
        > _scaled_variance() * n * sigmas_sq.numerator
    )


def alert_level(bands: Bands) -> Column:
    """Return the alert level for ``value``.

    This is ``surge`` or ``drop`` outside the major band, ``minor`` outside only the minor band,
    and ``ok`` otherwise.
    """
    direction = F.when(scaled_deviation() > 0, "surge").otherwise("drop")
    return (
        F.when(is_outlier(bands.major), direction)
        .when(is_outlier(bands.minor), "minor")
        .otherwise("ok")
    )


def _scaled_variance() -> Column:
    """Return ``n * (n - 1)`` times the sample variance."""
    return F.expr("n * squares - total * total")

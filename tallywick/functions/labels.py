"""Display labels for coded or missing values in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LABEL = "unknown"
TOTAL_LABEL = "All"


def or_unknown(column: str) -> Column:
    """Replace nulls with ``unknown``, keeping the column name."""
    return F.coalesce(column, F.lit(UNKNOWN_LABEL)).alias(column)


def gender_label(code: Column) -> Column:
    """Return ``male`` for code 0 and ``female`` for anything else, including null."""
    return F.when(code == 0, "male").otherwise("female")


def age_band(age: Column) -> Column:
    """Return ``25-`` below 25, ``25-35`` below 35, and ``35+`` otherwise, including for null."""
    return F.when(age < 25, "25-").when(age < 35, "25-35").otherwise("35+")


def arm_label(group: Column, test_group: int, control_group: int) -> Column:
    """Return ``test``, ``control``, or the group number as a string for any other group."""
    return (
        F.when(group == test_group, "test")
        .when(group == control_group, "control")
        .otherwise(group.cast("string"))
    )


def ctr_cohort(ctr: Column, threshold: float) -> Column:
    """Return ``high_ctr`` strictly above the threshold, else ``low_ctr``, including for null."""
    return F.when(ctr > threshold, "high_ctr").otherwise("low_ctr")

"""Helpers for timezone-naive timestamps (``timestamp_ntz``).

Several of Spark's date functions convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for midnight at the start of a date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_hour_minute(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm``."""
    return F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp))


def minute_of_day(timestamp: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def interval_to_seconds(interval: Column) -> Column:
    """Convert a timestamp difference to exact seconds, including the fractional part."""
    return interval.cast("decimal(18,6)")

"""Strict parsing of exported text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

# The only formats allowed in an export. A plain cast would also accept padding, a plus sign
# or a date without a time, and anchoring with ``$`` would allow a trailing newline.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    raise TypeError(f"Exports have no fields of type {data_type.simpleString()}.")

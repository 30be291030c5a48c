"""Schema definitions for input and shared tables, and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()


class SchemaError(ValueError):
    """Raised when column names or types do not match the declared schema."""


def columns(*fields: StructField, **dtypes: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in dtypes.items())]
    )


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise ``SchemaError`` unless column names and types match, ignoring column order."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (actual_schema, expected_schema)
    )
    if actual != expected:
        raise SchemaError(
            f"{table_name} does not fit its declared schema: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}."
        )


FEED_EVENT = columns(
    user_id=BIGINT,
    post_id=BIGINT,
    action=TEXT,
    ts=TIMESTAMP_NTZ,
    gender=INT,
    age=INT,
    os=TEXT,
    source=TEXT,
    country=TEXT,
    exp_group=INT,
)
FEED_LOG = columns(*FEED_EVENT, loaded_at=TIMESTAMP_NTZ)

MESSAGE_EVENT = columns(user_id=BIGINT, receiver_id=BIGINT, ts=TIMESTAMP_NTZ)
MESSAGE_LOG = columns(*MESSAGE_EVENT, loaded_at=TIMESTAMP_NTZ)

EXPORT_LINES = columns(line_id=BIGINT, file_name=TEXT, line=TEXT)

DAILY_REPORT = columns(
    date=DATE,
    variable=TEXT,
    value=TEXT,
    views=BIGINT,
    likes=BIGINT,
    messages_sent=BIGINT,
    messages_received=BIGINT,
)

EXPERIMENTS = columns(
    experiment_id=BIGINT,
    title=TEXT,
    start_date=DATE,
    end_date=DATE,
    test_group=INT,
    control_group=INT,
    salt=TEXT,
)

SLOT_HISTORY = columns(day=DATE, slot=TIMESTAMP_NTZ, metric=TEXT, value=BIGINT)

USER_TOTALS = columns(
    user_id=BIGINT,
    exp_group=INT,
    views=BIGINT,
    likes=BIGINT,
    ctr=DOUBLE,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
    n_batches=INT,
)

"""Builders for small input tables. All users, posts and malformed lines are synthetic."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallywick.sources import inputs, schemas

INPUT_TABLES = (
    inputs.FEED,
    inputs.MESSAGES,
    inputs.FEED_LINES,
    inputs.MESSAGE_LINES,
    inputs.DAILY_REPORT,
    inputs.EXPERIMENTS,
)

DEFAULT_EVENT_FIELDS = dict(
    post_id=1, gender=0, age=30, os="north", source="ads", country="Aland", exp_group=1
)
MALFORMED_VALUES = [
    "",
    " 1",
    "+1",
    "1.0",
    "007",
    "-0",
    "9" * 19,
    "2024-02-30 10:00:00",
    "a\tb",
    "1\r",
]


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_event(
    ts="2024-01-29 10:00", user_id=1, action="view", loaded_at=None, **fields
) -> dict:
    """Build a feed event. ``loaded_at`` defaults to the event time."""
    return dict(
        DEFAULT_EVENT_FIELDS,
        user_id=user_id,
        action=action,
        **_make_timestamps(ts, loaded_at),
        **fields,
    )


def make_message(
    ts="2024-01-29 10:00", user_id=1, receiver_id=2, loaded_at=None
) -> dict:
    return dict(
        user_id=user_id, receiver_id=receiver_id, **_make_timestamps(ts, loaded_at)
    )


def activity(
    user_id, exp_group, likes, views, ts="2024-01-16 10:00", **fields
) -> list[dict]:
    """Build feed events for one user with the given like and view counts."""
    actions = ["like"] * likes + ["view"] * views
    return [
        make_event(ts, user_id, action, exp_group=exp_group, **fields)
        for action in actions
    ]


def make_export_lines(*lines: str | None, first_id: int = 0) -> list[dict]:
    numbered_lines = enumerate(lines, start=first_id)
    return [
        dict(line_id=line_id, file_name="export.tsv", line=line)
        for line_id, line in numbered_lines
    ]


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, by_day: bool = False, **tables: list[dict]) -> str:
    """Write every input table, empty unless rows are given. ``by_day`` partitions logs by day."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = _to_arrow_table(table.schema, tables.get(table.name, []))
        if by_day and "ts" in arrow_table.column_names:
            with_day = arrow_table.append_column(
                "day", arrow_table["ts"].cast(pa.date32())
            )
            pq.write_to_dataset(with_day, data_dir / table.file_name, ["day"])
        else:
            pq.write_table(arrow_table, data_dir / table.file_name)
    return str(data_dir)


def deliver(data_dir: Path, table: inputs.InputTable, rows: list[dict]) -> None:
    """Add a Parquet file to a table directory, setting its mtime so that a stream reads it last."""
    table_dir = data_dir / table.file_name
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(table_dir))
    path = table_dir / f"delivery-{file_index}.parquet"
    pq.write_table(_to_arrow_table(table.schema, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def generate_edge_case_tables(seed: int, size: int = 3000) -> dict[str, list[dict]]:
    """Generate random tables with many edge cases, skewed so one user has a third of the events."""
    rng = random.Random(seed)
    choice = rng.choice
    users = [None, -7, 0, 2**63 - 1, *range(1, 60), *[99] * 32]
    days = [day for day in range(-1, 32) if day not in (4, 19)]
    times = [
        "00:00",
        "11:59:59.999999",
        "12:00",
        "12:07",
        "12:14:59.999999",
        "23:59:59.999999",
    ]
    minutes_late = [
        0,
        0,
        0,
        0,
        1,
        15,
        20,
        30,
        31,
        -3,
        -4000,
        47 * 60,
        24 * 60 + 20,
        40_000,
    ]

    def random_timestamps() -> dict:
        ts = at(f"2024-01-01 {choice(times)}") + timedelta(days=choice(days))
        loaded_at = ts + timedelta(minutes=choice(minutes_late))
        return dict(ts=choice([ts] * 30 + [None]), loaded_at=loaded_at)

    def random_feed_row() -> dict:
        user_id = choice(users)
        return dict(
            random_timestamps(),
            user_id=user_id,
            post_id=choice([None, -1, *range(30)]),
            action=choice(["view"] * 9 + ["like"] * 3 + ["View", "like ", "", None]),
            gender=choice([0, 0, 1, 2, None]),
            age=choice([-1, 24, 25, 34, 35, 999, None]),
            os=choice(["north", "north", "North", "", "unknown", None]),
            source=choice(["ads", "ads", 'a "b", c', "x" * 500, None]),
            country=choice(
                ["Veldoria", "Veldoria", "Côte d'Ambrel", "All", "unknown", None]
            ),
            exp_group=choice([(user_id or 0) % 4] * 12 + [1, 2, 4, None]),
        )

    def random_message_row() -> dict:
        return dict(
            random_timestamps(),
            user_id=choice(users),
            receiver_id=choice([*users, 500]),
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    def to_noisy_tsv(row: dict, schema: StructType) -> str | None:
        fields = [
            r"\N" if row[name] is None else str(row[name])[:19] for name in schema.names
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = choice(MALFORMED_VALUES)
        return choice(["\t".join(fields)] * 20 + ["", None])

    feed = add_duplicates([random_feed_row() for _ in range(size)])
    messages = add_duplicates([random_message_row() for _ in range(size // 3)])
    exported_messages = add_duplicates(
        messages[: size // 30] + [random_message_row() for _ in range(size // 30)]
    )
    stale_report_rows = [
        (date(2024, 1, day), "os", "", 1, 2, 3, 4) for day in (3, 3, 29, 30, 30)
    ]
    experiments = [
        (1, "plain", date(2024, 1, 15), date(2024, 1, 21), 2, 1, "sål_t"),
        (2, None, date(2024, 1, 18), None, 3, 0, ""),
        (3, "one day", date(2024, 1, 17), date(2024, 1, 17), 4, 1, "a"),
        (4, "no such group", date(2024, 1, 1), date(2024, 1, 30), 1, 7, "a"),
        (5, "against itself", date(2024, 1, 8), date(2024, 1, 14), 2, 2, "b"),
        (6, "ends before it starts", date(2024, 1, 20), date(2024, 1, 10), 2, 1, "c"),
    ]
    return dict(
        feed_actions=feed,
        message_actions=messages,
        feed_lines=add_duplicates(
            make_export_lines(
                *(to_noisy_tsv(row, schemas.FEED_EVENT) for row in feed[: size // 10])
            )
        ),
        message_lines=add_duplicates(
            make_export_lines(
                *(to_noisy_tsv(row, schemas.MESSAGE_EVENT) for row in exported_messages)
            )
        ),
        daily_report=stale_report_rows,
        experiments=experiments,
    )


def _make_timestamps(ts, loaded_at) -> dict:
    return dict(ts=at(ts), loaded_at=at(loaded_at or ts or "2024-01-29 10:00"))


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

"""Tests for schema validation, table storage and parameterised ad hoc queries."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywick import execution
from tallywick.plans.kpis import parameterised_feed_query
from tallywick.sources import ledgers
from tallywick.sources.folders import Folder
from tallywick.sources.inputs import MESSAGES
from tallywick.sources.ledgers import MicroBatchStore, UpsertTable
from tallywick.sources.queries import MissingParameterError
from tallywick.sources.schemas import BIGINT, DATE, INT, TEXT, SchemaError, columns
from tallywick.sources.tables import DailyPartitionedTable, SummaryTable
from tests.builders import make_event, make_df, make_message, write_tables
from tests.checking import (
    Stopped,
    assert_rows_equal,
    list_parquet_files,
    get_physical_plan,
    count_scanned_rows,
    stopping,
)

COUNTS_SCHEMA = columns(day=DATE, n=BIGINT)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS_SCHEMA, list(rows))


def inject_failure(rows):
    return rows.withColumn("n", F.raise_error("stopped").cast("long"))


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("read", [MESSAGES.read, MESSAGES.stream])
@pytest.mark.parametrize(
    "alter",
    [
        lambda df: df.drop("receiver_id"),
        lambda df: df.withColumn("user_id", F.col("user_id").cast("int")),
        lambda df: df.withColumn("note", F.lit("")),
    ],
)
def test_input_rejects_schema_mismatch(spark, tmp_path, alter, read):
    messages_df = make_df(spark, MESSAGES.schema, [make_message()])
    alter(messages_df).write.parquet(str(tmp_path / MESSAGES.file_name))
    with pytest.raises(SchemaError, match="message_actions"):
        read(spark, str(tmp_path))


def test_new_table_is_empty_with_declared_schema(folder):
    table = DailyPartitionedTable(folder, COUNTS_SCHEMA)
    for df in table.read(), table.read([MONDAY]):
        assert (df.dtypes, df.count()) == ([("day", "date"), ("n", "bigint")], 0)


def test_table_enforces_schema(folder, counts):
    table = DailyPartitionedTable(folder, COUNTS_SCHEMA)
    with pytest.raises(SchemaError):
        table.append(counts((MONDAY, 1)).withColumn("n", F.lit("1")))
    with pytest.raises(SchemaError):
        DailyPartitionedTable(folder, columns(day=DATE, n=TEXT))


def test_table_creation_rejects_directory_with_unrelated_files(folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        DailyPartitionedTable(folder, COUNTS_SCHEMA)


def test_append_matches_columns_by_name(folder, counts):
    table = DailyPartitionedTable(folder, COUNTS_SCHEMA)
    table.append(counts((MONDAY, 1), (None, 2)).select("n", "day"))
    assert table.days() == {MONDAY, None}
    assert_rows_equal(table.read([None, TUESDAY]), [(None, 2)])


def test_replace_days_preserves_other_partitions(folder, counts):
    table = SummaryTable(folder, COUNTS_SCHEMA)
    table.append(counts((MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)))
    table.replace_days(counts((TUESDAY, 3)), [TUESDAY])
    assert_rows_equal(table.read(), [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 3)])
    table.replace_days(counts(), [MONDAY])
    assert_rows_equal(table.read(), [(TUESDAY, 3)])
    with pytest.raises(ValueError, match="outside"):
        table.replace_days(counts((TUESDAY, 4)), [MONDAY])


def test_failed_overwrite_preserves_existing_rows(folder, counts):
    table = DailyPartitionedTable(folder, COUNTS_SCHEMA)
    table.append(counts((MONDAY, 1)))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite_days(inject_failure(counts((MONDAY, 2)).repartition(2)))
    assert_rows_equal(table.read(), [(MONDAY, 1)])


def test_append_missing_skips_existing_rows(folder, counts, tmp_path):
    table = DailyPartitionedTable(folder, COUNTS_SCHEMA)
    rows = [(MONDAY, None), (None, 1), (TUESDAY, None)]
    table.append_missing(counts(*rows[:2]), ["n"])
    table.append_missing(counts(*rows), ["n"])
    files_before = list_parquet_files(tmp_path)
    table.append_missing(counts(*rows), ["n"])
    assert_rows_equal(table.read(), rows)
    assert list_parquet_files(tmp_path) == files_before


def test_update_days_rewrites_only_changed_partitions(folder, counts, tmp_path):
    table = SummaryTable(folder, COUNTS_SCHEMA)
    table.update_days(counts((MONDAY, None), (TUESDAY, 2)), [MONDAY, TUESDAY])
    files_before = list_parquet_files(tmp_path / f"day={MONDAY}")
    table.update_days(counts((MONDAY, None)), [MONDAY, TUESDAY])
    assert_rows_equal(table.read(), [(MONDAY, None)])
    assert list_parquet_files(tmp_path / f"day={MONDAY}") == files_before


def test_micro_batch_store_compacts_across_failures_and_replays(
    folder, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledgers, "FAN_IN", 2)
    for batch_id in range(8):
        batch_df = counts((MONDAY, 1), *[(TUESDAY, 1)] * (batch_id % 2))
        store = MicroBatchStore(folder, COUNTS_SCHEMA, add_up)
        with stopping(Folder, "write_text"), pytest.raises(Stopped):
            store.record(batch_id, batch_df)
        assert sum(row.n for row in store.read([MONDAY]).collect()) == batch_id
        for _ in range(2):
            assert MONDAY in MicroBatchStore(folder, COUNTS_SCHEMA, add_up).record(
                batch_id, batch_df
            )
    assert_rows_equal(
        MicroBatchStore(folder, COUNTS_SCHEMA).read([MONDAY, TUESDAY]),
        [(MONDAY, 8), (TUESDAY, 4)],
    )
    assert len(list(tmp_path.glob(f"day={MONDAY}/segment=*"))) <= 4


def test_read_near_avoids_full_partition_scan(spark, folder):
    schema = columns(day=DATE, cell=INT, id=BIGINT)
    store = MicroBatchStore(folder, schema)
    batch_df = spark.range(200_000).selectExpr(
        f"DATE '{MONDAY}' day", "int(id % 1000) cell", "id"
    )
    store.record(0, batch_df)
    matched_df = store.read_near(
        make_df(spark, schema, [(MONDAY, cell, 0) for cell in (3, 4, 500, 998)])
    )
    assert len(matched_df.collect()) == 800
    assert count_scanned_rows(matched_df) < 2500


def test_write_parallelism_scales_with_segment_size(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(ledgers, "FAN_IN", 2)
    n_tasks = 2 * execution.get_parallelism(spark)
    store = MicroBatchStore(folder, columns(day=DATE, cell=INT))
    for batch_id in range(2):
        cells_df = spark.range(batch_id, 20 * n_tasks, 2)
        store.record(
            batch_id, cells_df.selectExpr(f"DATE '{MONDAY}' day", "int(id) cell")
        )
        segment_dir = tmp_path / f"day={MONDAY}" / f"segment={batch_id}"
        assert len(list_parquet_files(segment_dir)) == n_tasks * (batch_id + 1)
    assert_rows_equal(
        store.read([MONDAY]), [(MONDAY, cell) for cell in range(20 * n_tasks)]
    )


def test_upsert_is_atomic_and_idempotent(folder, counts, monkeypatch):
    monkeypatch.setattr(ledgers, "FAN_IN", 2)
    table = UpsertTable(folder, COUNTS_SCHEMA, add_up)
    for batch_id in "abc":
        assert table.upsert(batch_id, counts((MONDAY, 1)))
    assert not table.upsert("a", counts((MONDAY, 1)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert("d", inject_failure(counts((MONDAY, 10)).repartition(2)))
    assert_rows_equal(table.read(), [(MONDAY, 3)])
    assert table.batches() == ["c", "b", "a"]
    assert UpsertTable(folder, COUNTS_SCHEMA, add_up, remembered=1).upsert(
        "d", counts((MONDAY, 10))
    )
    assert_rows_equal(table.read(), [(MONDAY, 13)])
    assert table.batches() == ["d"]


def test_write_text_overwrites_without_leaving_temp_files(folder, tmp_path):
    folder.write_text("note", "first")
    folder.write_text("note", "zweite Größe")
    assert folder.read_text("note") == "zweite Größe"
    assert not list(tmp_path.glob("_*"))


def test_query_parameters_prevent_sql_injection(spark, tmp_path):
    # Synthetic SQL injection payload.
    payload = "x\\' OR '1'='1 {feed} :other"
    data_dir = write_tables(
        tmp_path, feed_actions=[make_event(country=payload), make_event()]
    )
    query = "SELECT country FROM feed WHERE country = :country"
    actual = parameterised_feed_query(
        spark, data_dir, query=query, parameters={"country": payload}
    )
    assert_rows_equal(actual, [(payload,)])


@pytest.mark.parametrize("parameters", [None, {"other": 1}])
def test_query_rejects_missing_parameter(spark, empty_dir, parameters):
    query = "SELECT * FROM feed WHERE age > :youngest"
    with pytest.raises(MissingParameterError, match="youngest"):
        parameterised_feed_query(spark, empty_dir, query=query, parameters=parameters)


def test_query_is_passed_to_spark_verbatim(spark, tmp_path):
    feed = [
        make_event(country="Veldoria"),
        make_event(None, country="Veldorib"),
        make_event(),
    ]
    query = """WITH long AS (SELECT * FROM feed WHERE country RLIKE '^[A-Z][a-z]{7}$')
        SELECT country, '{{x}} {feed}' AS braces FROM long ORDER BY country DESC -- latest first"""
    actual = parameterised_feed_query(
        spark, write_tables(tmp_path, feed_actions=feed), query=query
    )
    assert actual.collect() == [
        ("Veldorib", "{{x}} {feed}"),
        ("Veldoria", "{{x}} {feed}"),
    ]
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


def test_default_query_prunes_partitions(spark, sparse_dir):
    plan = get_physical_plan(parameterised_feed_query(spark, sparse_dir))
    assert re.search(r"PartitionFilters: .*>= 2024-01-16.*<= 2024-01-29", plan)

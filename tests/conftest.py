"""Shared fixtures: a local SparkSession and the test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallywick.session import build_session
from tests.builders import generate_edge_case_tables, write_tables
from tests.checking import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def scalable_checkpoints(monkeypatch):
    """Check each plan before it is checkpointed, since checkpointing truncates the lineage."""
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_plan_check(df):
        assert_scalable(df)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_plan_check)


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic large inputs."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with one month of logs from about 500 users."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample dataset with ten times as many users, for accuracy tests."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory) -> str:
    """Edge-case tables so small that many groups are empty, with logs partitioned by day."""
    tables = generate_edge_case_tables(seed=3, size=60)
    return write_tables(tmp_path_factory.mktemp("sparse"), by_day=True, **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty log tables with a populated experiments table."""
    experiments = generate_edge_case_tables(seed=1)["experiments"]
    return write_tables(tmp_path_factory.mktemp("empty"), experiments=experiments)


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

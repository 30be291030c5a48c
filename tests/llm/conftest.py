"""Fixtures for the corpus tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.checking import get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(autouse=True)
def scalable_checkpoints(monkeypatch):
    """Allow Python UDFs in checkpointed plans, but still reject Cartesian and nested loop joins."""
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_plan_check(df):
        assert not re.findall(r"Cartesian\w+|\w+NestedLoop\w+", get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_plan_check)


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])

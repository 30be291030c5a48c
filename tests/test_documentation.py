"""Test that the documentation lists every job and its actual output columns."""

import re
from pathlib import Path

import pytest

from tests.checking import JOBS, assert_scalable, run_sql, get_reference_sql

ROOT = Path(__file__).parents[1]
RESULT_ROW = re.compile(r"^\| `(\w+)` \| [^|]+ \| `(.+)` \|$", re.MULTILINE)


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_documented_columns(spark, sparse_dir, name):
    documented_columns = dict(
        RESULT_ROW.findall((ROOT / "docs" / "results.md").read_text())
    )
    if sql := get_reference_sql(name):
        # The cross-check tests already verify that the job's columns match this query's.
        result = run_sql(sql, sparse_dir)
    else:
        result = JOBS[name](spark, sparse_dir)
        assert_scalable(result)
    assert ", ".join(result.columns) == documented_columns[name]

"""Cross-check every job that has a reference SQL query against DuckDB."""

from functools import partial

import pytest

from tallywick.execution import run_concurrently
from tests.checking import JOBS, assert_matches_sql, assert_scalable, get_reference_sql


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(
    spark, sample_dir, awkward_dir, sparse_dir, empty_dir, name
):
    def check_job(data_dir):
        result = JOBS[name](spark, data_dir)
        assert_scalable(result)
        assert_matches_sql(result, get_reference_sql(name), data_dir)

    data_dirs = sample_dir, awkward_dir, sparse_dir, empty_dir
    run_concurrently(spark, [partial(check_job, data_dir) for data_dir in data_dirs])


@pytest.mark.parametrize(
    "name",
    [
        "arm_ctr_summary",
        "experiment_scorecard",
        "cohort_threshold_fit",
        "ctr_histogram_auto",
    ],
)
def test_ranks_are_correct_across_partitions(spark, many_partitions, sample_dir, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )

"""Compare the output of each deterministic job with its reference SQL query run in DuckDB."""

import pytest

from gaugeflow.jobs.catalog import discover_jobs, load_expected_sql
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("job", load_expected_sql())
def test_job_output_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        discover_jobs()[job](spark, data_dir), run_reference_sql(job, data_dir)
    )


def test_edge_case_tables_produce_rows_for_every_job(awkward_dir):
    assert [
        job for job in load_expected_sql() if not run_reference_sql(job, awkward_dir)
    ] == []

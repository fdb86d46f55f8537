"""Test that each job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from chartstats.catalog import TABLE_JOBS
from chartstats.plans.exports import uploads
from tests.helpers import assert_same_rows, run_duckdb


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


JOBS = {job.__name__: job for jobs in TABLE_JOBS.values() for job in jobs}
WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Jobs that choose a query plan based on the size of an intermediate table.
SIZE_DEPENDENT_JOBS = [
    "country_profile",
    "scan_csv_records",
    "quarantine_bad_lines",
    "incremental_country_profile",
    "export_overlap",
    "export_version_diff",
    "merge_and_shard",
    "shard_by_bytes",
    "shard_by_country",
    "shard_sorted_entries",
    "fill_missing_measures",
    "format_key_values",
    "country_measure_distribution",
    "measure_outliers",
]


def assert_job_matches_sql(spark, name, data_dir):
    result = JOBS[name](spark, data_dir)
    expected = run_duckdb(data_dir, get_reference_sql(JOBS[name]))
    if "line" not in expected.column_names:
        result = result.drop("line")
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert assert_job_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert assert_job_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_data_plans_match_sql(spark, odd_dir, as_if_large, name):
    assert_job_matches_sql(spark, name, odd_dir)


def test_large_upload_profile_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(uploads, "_LARGE_UPLOAD_BYTES", 200)
    assert_job_matches_sql(spark, "upload_profile_by_header", odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    n_title_lines = 5 if name == "format_key_values" else 0
    assert len(JOBS[name](spark, empty_dir).collect()) == n_title_lines

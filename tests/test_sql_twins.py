"""Every job with a reference SQL query matches its output on sample, edge case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from auditloom.catalog import discover_jobs
from auditloom.cli import parse_job_options
from auditloom.sql_twins import has_reference_sql
from tests.support.compare import assert_matches_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_reference_sql(name)}

parametrize_jobs = pytest.mark.parametrize("name", JOBS)


def compare_selected_jobs(
    request, test_name: str, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Compare a test's selected jobs with their reference SQL concurrently, as one job leaves most cores idle.

    Each future resolves to the names of the entries its job wrote to the output directory.
    """
    output_dir = request.getfixturevalue("tmp_path_factory").mktemp("outputs")
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]

    def compare_job(name: str) -> list[str]:
        options = parse_job_options(JOBS[name], [], str(output_dir / name))
        assert_matches_reference_sql(
            JOBS[name](spark, data_dir, **options), name, data_dir
        )
        return [path.name for path in output_dir.glob(f"{name}/*")]

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_job, name) for name in reversed(job_names)}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return compare_selected_jobs(request, "test_on_sample_tables", spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, strained, awkward_dir):
    return compare_selected_jobs(
        request, "test_on_awkward_tables_with_hot_keys", strained, awkward_dir
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return compare_selected_jobs(request, "test_on_empty_tables", spark, empty_dir)


def test_output_table_names_are_unique_across_jobs(on_empty):
    composite_jobs = {"audit_all_subjects", "interpret_in_batches"}
    output_tables = [
        table
        for name in set(on_empty) - composite_jobs
        for table in on_empty[name].result()
    ]
    assert sorted(output_tables) == sorted(set(output_tables))

"""Check that every job with a reference SQL statement matches that statement's DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparestock.cli import discover_jobs
from sparestock.sql_checks import list_statement_names
from tests.comparison import assert_same_table, run_sql_statement
from tests.settings import CLUSTER_PLAN_CONF
from tests.tables import write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())

# These jobs report a fixed list of tests, steps or models regardless of the input data.
FIXED_ROW_COUNTS = {"not_null_report": 7, "batch_counts": 8, "build_models": 15}


@pytest.fixture(scope="module")
def folders(sample, messy, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample("sf0.01"), "messy": messy, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the jobs for all selected tests concurrently, as a single job leaves most cores idle."""

    def run_job(name, data):
        session = spark.newSession()
        if data == "messy":
            for setting, value in CLUSTER_PLAN_CONF.items():
                session.conf.set(setting, value)
        return JOBS[name](session, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, folders, name, data):
    expected = run_sql_statement(folders[data], name)
    assert expected.num_rows > 0
    assert_same_table(runs[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_input(runs, name, data):
    assert runs[name, data].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)

"""Check that each job matches its reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from muster import jobs
from tests.support import assert_matches_sql, write_tables

JOBS = jobs.catalog()


def get_reference_sql(name):
    module_name = JOBS[name].__module__.replace(".jobs.", ".jobs.sql.")
    return getattr(import_module(module_name), name.upper(), None)


def check(spark, folder, name):
    result_df = JOBS[name](spark, folder)
    if get_reference_sql(name):
        assert_matches_sql(result_df, folder, get_reference_sql(name))
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, sample_dir, odd_dir, tmp_path_factory):
    """Run the selected checks in a thread pool, since each mostly waits on small Spark jobs."""
    setups = {
        "sample": (spark, sample_dir),
        "odd": (strained, odd_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    selected = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(check, *setups[dataset], name)
        for dataset, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_job_without_reference_sql_runs_successfully(outcomes, tables, name):
    outcomes[tables, name].result()

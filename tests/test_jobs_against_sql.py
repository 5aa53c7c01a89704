"""Compare every job that can be expressed in SQL with its reference query, row by row."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadmart.sources.schemas import SCHEMAS
from tests.support import (
    EXPECTED_SQL,
    JOBS,
    assert_matches_sql,
    write_sources,
    page,
    record,
)

# On empty input, these jobs still return their penalties, published intercepts and published columns.
EMPTY_INPUT_ROW_COUNTS = {
    "cross_validate_estimator": 5,
    "coefficient_drift": 2,
    "publish_named_tables": 25,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("empty")
    intercept = {"feature": "Intercept", "coefficient": 1.0}
    coefficient_sets = [intercept | {"set_name": name} for name in ("encoded", "plain")]
    write_sources(
        source_dir,
        **{name: [] for name in SCHEMAS} | {"coefficient_sets": coefficient_sets},
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def long_pull_dir(spark, tmp_path_factory):
    """Write a pull of 1,000 shuffled pages whose cursor cycles at the 900th, plus single-page pulls."""
    rng, pages = random.Random(0), []
    for index, page_id in enumerate(rng.sample(range(2000), 2000)):
        contact = record("a", f"20{rng.randrange(10, 99)}-01-01")
        if index < 1000:
            request_cursor = str(index) if index else None
            next_cursor = str(index % 899 + 1)
            pages.append(
                page(
                    page_id,
                    contact,
                    pull_id=0,
                    request_after=request_cursor,
                    after=next_cursor,
                )
            )
        else:
            pages.append(page(page_id, contact, pull_id=index))
    source_dir = tmp_path_factory.mktemp("long_pull")
    write_sources(source_dir, contact_pages=pages)
    return str(source_dir)


@pytest.fixture(scope="module")
def runs():
    """Yield a thread pool and a cache of job futures. A single small job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_on(spark, runs, request, name):
    """Return a function that runs this case's job and concurrently starts those of other selected cases."""
    pool, futures = runs
    selected_cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def run_job(job_name, source_dir):
        return JOBS[job_name](spark, source_dir).toArrow()

    def submit_and_wait(source_dir):
        for job_name in (item.callspec.params["name"] for item in selected_cases):
            if (job_name, source_dir) not in futures:
                futures[job_name, source_dir] = pool.submit(
                    run_job, job_name, source_dir
                )
        return futures[name, source_dir].result()

    return submit_and_wait


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_sample_tables(run_on, sample_dir, name):
    result = run_on(sample_dir)
    assert result.num_rows > 0
    assert_matches_sql(result, sample_dir, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_case_tables(run_on, awkward_dir, name):
    assert_matches_sql(run_on(awkward_dir), awkward_dir, EXPECTED_SQL[name])


@pytest.mark.parametrize(
    "name", ["follow_cursor_chains", "page_cursors", "pull_load_counts"]
)
def test_matches_sql_on_long_pull(run_on, long_pull_dir, name):
    assert_matches_sql(run_on(long_pull_dir), long_pull_dir, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(run_on, empty_dir, name):
    result = run_on(empty_dir)
    if name in EXPECTED_SQL:
        assert_matches_sql(result, empty_dir, EXPECTED_SQL[name])
    else:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

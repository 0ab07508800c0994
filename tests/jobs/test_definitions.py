"""Test that every job with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgermill.catalog import discover_jobs
from ledgermill.definitions import get_job_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql_definition,
    sample_dir,
    settings,
)

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}

# The edge-case dataset runs with the query plans for large tables, in a time zone with daylight saving time.
SETTINGS = {
    "sample": {},
    "odd": {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty": {},
}

CASES = [(tables, name) for tables in SETTINGS for name in JOBS_WITH_SQL]
# The verified export must reject empty inputs, which its own tests cover.
CASES.remove(("empty", "verified_account_join_export"))


@pytest.fixture(scope="module")
def checks(
    request, spark, odd_bank, empty_bank
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently and yield their futures. One job can't saturate the cores on such small tables."""

    def run_case(tables: str, name: str) -> None:
        data_dir = {"odd": odd_bank, "empty": empty_bank}.get(tables) or sample_dir(
            "sf0.01"
        )
        session = spark.newSession()
        with settings(session, SETTINGS[tables]):
            assert_matches_sql_definition(
                JOBS_WITH_SQL[name](session, data_dir), JOBS_WITH_SQL[name], data_dir
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_sql_definition(checks, tables, name):
    checks[tables, name].result()

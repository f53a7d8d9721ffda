"""Test that every query with a SQL equivalent matches DuckDB on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from unittest import mock

import pytest

from parcel_ledger.__main__ import JOBS
from parcel_ledger.operators import balancing
from parcel_ledger.plans import invoice_loads, label_only, tracking, voiding
from parcel_ledger.sources import folders
from parcel_ledger.statements import STATEMENT_FILES, build_statement
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.inspection import spark_settings
from tests.tables import COLUMNS, append_parquet_file

# Disable auto-broadcast so joins are planned as for very large tables, and use a time zone
# whose DST gap contains timestamps from the test data.
EDGE_CASE_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
# Also lower the jobs' own size thresholds to exercise salted joins and the large-data code paths.
EDGE_CASE_LIMITS = [
    (balancing, "MIN_SLICE_ROWS", 3),
    (invoice_loads, "MAX_BROADCAST_BYTES", 0),
    (label_only, "MAX_BROADCAST_CANDIDATES", 0),
    (tracking, "MAX_BROADCAST_CANDIDATES", 0),
    (voiding, "MAX_BROADCAST_CANDIDATES", 0),
    (folders, "MAX_BROADCAST_CHANGES", 0),
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, sample_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield a comparison future per selected test. They run concurrently because query planning dominates runtime."""
    data_dir = (
        sample_dir
        if request.param == "sample"
        else tmp_path_factory.mktemp(request.param)
    )
    if request.param == "awkward":
        write_edge_case_tables(data_dir)
    if request.param == "empty":
        for table in COLUMNS:
            append_parquet_file(data_dir, table)

    def compare(job_name: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, str(data_dir)), build_statement(job_name), data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(spark_settings(spark, EDGE_CASE_SESSION_CONF))
            for module, limit_name, value in EDGE_CASE_LIMITS:
                stack.enter_context(mock.patch.object(module, limit_name, value))
        pool = stack.enter_context(ThreadPoolExecutor(4))
        futures = {job_name: pool.submit(compare, job_name) for job_name in job_names}
    yield futures


@pytest.mark.parametrize("name", STATEMENT_FILES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

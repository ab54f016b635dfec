"""Test that each query with a reference SQL statement matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockcast.queries import ingestion, get_builtin_queries, streams
from stockcast.queries.sql import list_statement_names
from tests.support import assert_matches_statement, load_database

QUERIES = get_builtin_queries()
QUERIES_WITH_SQL = [name for name in list_statement_names() if name in QUERIES]
# Queries that run full jobs are slowest. All run on the edge-case data; only SAMPLED_JOBS also run on sample data.
JOB_MODULES = {ingestion.__name__, streams.__name__}
SAMPLED_JOBS = ["ingest_landing_files", "export_daily_files", "stream_daily_history"]
# Queries that must do more than propagate an empty DataFrame when the input is empty.
NONEMPTY_ON_EMPTY_INPUT = [
    "color_breakdown",
    "export_daily_files",
    "forecast_settings_sweep",
    "ingest_in_drops",
    "kpi_headline",
    "oos_country_tier_totals",
    "product_day_factors",
    "runs_by_status",
    "silent_products",
    "stream_sales_at_zero_stock",
    "tier_cut_calibration",
    "wape_summary",
]
CASES = [
    *(("awkward_dir", name) for name in QUERIES_WITH_SQL),
    *(
        ("sample_dir", name)
        for name in QUERIES_WITH_SQL
        if QUERIES[name].__module__ not in JOB_MODULES
    ),
    *(("small_dir", name) for name in SAMPLED_JOBS),
    *(("empty_dir", name) for name in NONEMPTY_ON_EMPTY_INPUT),
]


def compare(spark, data_dir, name):
    assert_matches_statement(
        QUERIES[name](spark, data_dir), load_database(data_dir), name
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently because a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare, spark, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()

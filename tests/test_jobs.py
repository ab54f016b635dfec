"""End-to-end job tests. Expected KPIs come from running the reference SQL on manually filtered input."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Row
from stockcast.plans import maintenance
from stockcast.plans.screening import write_validated_lines
from stockcast.queries import stock
from stockcast.queries.common import invoice_lines
from stockcast.queries.sql import build_statement
from stockcast.schemas import KPI_COLUMNS
from stockcast.sources.tables import Table
from tests import made_up
from tests.made_up import INF, LAST_DAY, make_csv_line, write_landing_file, make_line
from tests.support import assert_same_rows, column, load_database, run_statement

DAY = timedelta(days=1)


def load_database_with_landed_lines(data_dir):
    connection = load_database(data_dir)
    connection.execute(
        f"CREATE OR REPLACE TABLE invoice_lines AS {build_statement('ingest_landing_files')}"
    )
    return connection


@pytest.fixture(scope="module")
def last_week_kpis(awkward_dir):
    connection, rows = load_database(awkward_dir), []
    trading_days = sorted(
        day for day, _ in run_statement(connection, "daily_revenue") if day
    )
    for day in reversed(trading_days[-7:]):
        connection.execute(
            f"DELETE FROM invoice_lines WHERE invoice_date >= DATE '{day + DAY}'"
        )
        rows += [
            Row(*KPI_COLUMNS)(*row) for row in run_statement(connection, "oos_kpis")
        ]
    return rows


def test_oos_flags_are_evaluated_against_next_trading_day_sales(
    spark, awkward_dir, last_week_kpis
):
    sales = {
        (code, day): amount
        for code, day, amount in run_statement(
            load_database(awkward_dir), "daily_history"
        )
    }
    next_day = dict(pairwise(sorted({row.observation_date for row in last_week_kpis})))
    outcomes_by_tier = defaultdict(list)
    for row in last_week_kpis:
        if row.observation_date in next_day:
            has_shortage = sales.get(
                (row.stock_code, next_day[row.observation_date]), -INF
            ) > round(row.current_balance, 6)
            outcomes_by_tier[row.tier].append(
                (1, row.is_oos, has_shortage, row.is_oos and has_shortage)
            )

    expected = []
    for tier, rows in outcomes_by_tier.items():
        n_rows, n_flagged, has_shortage, n_true_positives = map(sum, zip(*rows))
        precision_recall = [
            n_true_positives / total if total else None
            for total in (n_flagged, has_shortage)
        ]
        expected.append(
            (tier, n_rows, n_flagged, has_shortage, n_true_positives, *precision_recall)
        )
    assert_same_rows(stock.oos_flag_outcomes(spark, awkward_dir), expected)


def test_validation_cleans_valid_lines_and_stores_rejected_lines_unchanged(
    spark, tmp_path
):
    lines_df = made_up.make_input_df(
        spark,
        "invoice_lines",
        [make_line(" a", LAST_DAY, 2.0, 3), make_line(" a", LAST_DAY, 2.0, -3)],
    )
    validated_df = write_validated_lines(lines_df, f"{tmp_path}/lines").select(
        "outcome", "stock_code", "line_revenue"
    )
    assert_same_rows(validated_df, [("kept", "A", 6.0), ("returned", " a", None)])


def test_reset_refuses_to_delete_from_user_supplied_warehouse(warehouse):
    landing_file = write_landing_file(warehouse.landing, "day.csv", make_csv_line())
    with pytest.raises(PermissionError):
        maintenance.reset_all(warehouse, "YES")
    assert landing_file.exists()

"""Tests for stock balances, inventory rules and the KPI table."""

from datetime import date, timedelta

import pytest

from stockcast.operators import balance, kpi
from stockcast.queries.common import invoice_lines, stock_counts
from stockcast.session import create_literal_df
from tests import made_up
from tests.made_up import ANCHOR, LAST_DAY, NAN, make_line, make_reading
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    column,
    load_database,
)

DAY = timedelta(days=1)


def test_oos_threshold_never_falls_below_floor(spark):
    thresholds = {0.0: 5, 3.0: 5, 8.0: 8, 10.0: 10}
    rows = [(demand, 0.0) for demand in thresholds]
    flagged_df = kpi.flag_oos(
        create_literal_df(
            spark, rows, "corrected_forecast double, current_balance double"
        )
    )
    assert column(flagged_df, "oos_threshold", by="corrected_forecast") == thresholds


def test_inventory_rules_at_boundary_values(spark):
    expected = [
        (4.99, None, None, 0.0, 5.0, True, 0, "RED"),
        (5.0, 3.0, 1.0, 3.0, 5.0, False, 1, "RED"),
        (25.0, 20.0, 1.5, 30.0, 30.0, True, 35, "AMBER"),
        (79.5, 40.0, 1.0, 40.0, 40.0, False, 1, "AMBER"),
        (80.0, 100.0, 1.0, 100.0, 100.0, True, 120, "GREEN"),
        (-2.5, None, None, 0.0, 5.0, True, 3, "RED"),
        # In floating point, 50 * 1.1 is slightly greater than 55.
        (55.0, 50.0, 1.1, 55.0, 55.0, False, 55, "AMBER"),
    ]
    input_schema = "current_balance double, forecast double, bias_correction double"
    input_df = create_literal_df(spark, [row[:3] for row in expected], input_schema)
    assert_same_rows(
        kpi.balance_color(
            kpi.reorder_qty(kpi.flag_oos(kpi.corrected_forecast(input_df)))
        ),
        expected,
    )


def test_latest_country_includes_returns_and_skips_null_countries(spark):
    lines = [
        make_line("a", LAST_DAY - 2 * DAY, country="ZZ"),
        make_line("A", LAST_DAY - DAY, country="Y"),
        make_line("A ", LAST_DAY - DAY, quantity=-1, country="Z"),
        make_line("A", LAST_DAY, country=None),
        make_line("A", None, country="ZZZ"),
        make_line("UNDATED", None, country="X"),
        make_line("NOWHERE", LAST_DAY, country=None),
    ]
    countries_df = kpi.get_latest_country(
        made_up.make_input_df(spark, "invoice_lines", lines)
    )
    assert column(countries_df, "country") == {
        "A": "Z",
        "UNDATED": "X",
        "NOWHERE": None,
    }


def test_balance_is_latest_valid_count_as_of_anchor_date(spark):
    counts = [
        make_reading(9, "A", ANCHOR - DAY, 1.0),
        make_reading(1, "a", ANCHOR, 2.0, LAST_DAY),
        make_reading(2, "A ", ANCHOR, 3.0, LAST_DAY),
        make_reading(3, "A", ANCHOR, NAN),
        make_reading(4, "A", ANCHOR + DAY, 4.0),
        make_reading(5, "OLD", date(2020, 1, 1), -1.0),
        make_reading(6, "UNDATED", None, 7.0),
    ]
    snapshot_df = balance.balance_snapshot(
        made_up.make_input_df(spark, "stock_counts", counts), ANCHOR
    )
    assert_same_rows(
        snapshot_df,
        [("A", 3.0, ANCHOR, ANCHOR), ("OLD", -1.0, date(2020, 1, 1), ANCHOR)],
    )


def test_imputed_balance_is_deterministic_per_stock_code(spark):
    history_df = made_up.history(
        spark, A={"03-28": 500, "03-29": 60, "03-31": 40}, QUIET={"03-28": 5}
    )
    balances = column(balance.imputed_balance(history_df, ANCHOR), "current_balance")
    assert balances == {"A": pytest.approx(100 * (0.3 + 1.2 * 0.25292653567157686))}


def test_as_of_date_changes_forecast_weekday_but_not_balance(spark):
    lines_df = made_up.make_input_df(
        spark,
        "invoice_lines",
        [make_line("A", LAST_DAY - n * DAY, 30.0 - 10 * n) for n in range(3)],
    )
    counts_df = made_up.make_input_df(
        spark,
        "stock_counts",
        [make_reading(1, "A", ANCHOR, 40.0), make_reading(2, "A", ANCHOR + DAY, 0.0)],
    )

    def compute_kpis(as_of):
        kpis_df = kpi.compute_kpis_from_lines(lines_df, counts_df, as_of=as_of)
        return kpis_df.select(
            "corrected_forecast", "is_oos", "reorder_qty", "observation_date"
        )

    assert_same_rows(compute_kpis(None), [(45.0, True, 50, ANCHOR)])
    assert_same_rows(compute_kpis(ANCHOR + DAY), [(30.0, False, 20, ANCHOR)])


def test_kpis_are_empty_without_dated_sales(spark):
    lines_df = made_up.make_input_df(spark, "invoice_lines", [make_line("A", None)])
    counts_df = made_up.make_input_df(
        spark, "stock_counts", [make_reading(1, "A", ANCHOR, 1.0)]
    )
    assert kpi.compute_kpis_from_lines(lines_df, counts_df).isEmpty()


def test_kpis_are_independent_of_input_partitioning(spark, awkward_dir):
    lines_df = invoice_lines(spark, awkward_dir).repartition(11)
    counts_df = stock_counts(spark, awkward_dir).repartition(5)
    assert_matches_statement(
        kpi.compute_kpis_from_lines(lines_df, counts_df),
        load_database(awkward_dir),
        "oos_kpis",
    )
    assert_matches_statement(
        kpi.compute_kpis_from_lines(lines_df, None),
        load_database(awkward_dir),
        "oos_kpis_imputed",
    )

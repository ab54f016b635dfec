"""Test planning, stockouts, intermittent demand and returns against hand-computed values."""

from datetime import date, timedelta

from stockcast.operators import (
    audits,
    backtest,
    demand,
    inventory,
    planning,
    quality,
    tuning,
)
from stockcast.operators.balance import filter_valid_readings
from stockcast.session import create_literal_df
from tests import made_up
from tests.made_up import ANCHOR, LAST_DAY, make_line, make_reading
from tests.support import assert_same_rows, column


def march(day):
    return date(2024, 3, day)


def make_balances(spark, **balances):
    rows = [
        (code, march(day), float(amount))
        for code, days in balances.items()
        for day, amount in days.items()
    ]
    return create_literal_df(
        spark, rows, "stock_code string, observation_date date, current_balance double"
    )


def make_weekday_demand(spark, **demand_from_sunday):
    return create_literal_df(
        spark,
        demand_from_sunday.items(),
        "stock_code string, weekday_demand array<double>",
    )


def test_stock_runs_out_when_cumulative_demand_reaches_balance(spark):
    balances_df = make_balances(spark, EXACT={31: 30}, AMPLE={31: 281}, EMPTY={31: 0})
    runout_df = planning.project_runout(
        balances_df, make_weekday_demand(spark, EXACT=[10.0] * 7, AMPLE=[10.0] * 7)
    )
    assert column(runout_df, "days_left") == {"EXACT": 3, "AMPLE": None, "EMPTY": 1}


def test_orders_arrive_overnight_and_unmet_demand_is_lost(spark):
    plan_df = planning.build_reorder_plan(
        make_balances(spark, A={31: 4}),
        make_weekday_demand(spark, A=[0, 10, 2.5, 30, 0, 0, 0]),
    )
    rows_from_monday = (
        plan_df.orderBy("plan_date")
        .select("opening_balance", "is_oos", "reorder_qty")
        .collect()
    )
    assert rows_from_monday == [
        (4, True, 16),
        (16, False, 0),
        (13.5, True, 47),
        *[(47, False, 0)] * 4,
    ]


def test_days_without_stock_counts_do_not_split_stockout_episode(spark):
    episodes_df = inventory.find_stockout_episodes(
        make_balances(spark, A={1: 4, 9: -1, 10: 5, 20: 0})
    )
    assert_same_rows(
        episodes_df,
        [
            ("A", march(1), march(9), march(10), 2, -1.0),
            ("A", march(20), march(20), None, 1, 0.0),
        ],
    )


def test_lost_sales_exclude_days_before_first_sale(spark):
    history_df = made_up.history(spark, A={"03-22": 3, "03-26": 97})
    lost_sales_df = inventory.estimate_lost_sales(
        history_df, make_balances(spark, A={1: 0, 24: 50, 30: 1}), ANCHOR
    )
    assert_same_rows(lost_sales_df, [("A", 4, 40.0, 3.0, 37.0)])


def test_sales_are_compared_to_latest_stock_count_before_sale_date(spark):
    history_df = made_up.history(
        spark, A={"03-01": 99, "03-02": 6, "03-03": 5, "03-04": 7}
    )
    comparison_df = inventory.compare_sales_to_stock(
        history_df, make_balances(spark, A={1: 10, 3: 7})
    )
    assert_same_rows(
        comparison_df.select("tbl_dt", "counted_on", "sold_since_count", "oversold"),
        [
            (march(2), march(1), 6.0, False),
            (march(3), march(1), 11.0, True),
            (march(4), march(3), 7.0, False),
        ],
    )


def test_late_arriving_stock_count_does_not_change_color(spark):
    days_and_balances = [(5, 90.0), (6, 85.0), (4, 0.0), (6, 30.0), (7, 25.0)]
    readings = [
        make_reading(i, "A", march(day), amount)
        for i, (day, amount) in enumerate(days_and_balances)
    ]
    events_df = inventory.detect_color_changes(
        filter_valid_readings(
            made_up.make_input_df(spark, "stock_counts", readings * 2)
        )
    )
    assert_same_rows(
        events_df.select("reading_id", "old_color", "balance_color"),
        [(0, None, "GREEN"), (3, "GREEN", "AMBER")],
    )


def test_inactivity_is_measured_in_trading_days(spark):
    history_df = made_up.history(
        spark, QUIET={"03-01": 1, "03-02": 1}, BUSY={"03-20": 1, "03-31": 1}
    )
    inactive_df = inventory.silent_products(
        history_df, [march(1), march(2), march(20), ANCHOR]
    )
    assert_same_rows(inactive_df, [("QUIET", march(2), 2, 2, 0.25, False)])


def test_stock_count_is_stale_when_depleted_by_later_sales(spark):
    products_df = made_up.make_products(
        spark, USED_UP={"03-25": 8}, ENOUGH={"03-25": 2}, SOLD_BEFORE={"03-20": 8}
    )
    schema = "stock_code string, current_balance double, counted_on date, observation_date date"
    rows = [
        (code, 10.0, march(20), ANCHOR) for code in ("USED_UP", "ENOUGH", "SOLD_BEFORE")
    ]
    stale_df = audits.find_stale_counts(
        create_literal_df(spark, rows, schema), products_df, ANCHOR
    )
    assert_same_rows(stale_df, [("USED_UP", march(20), 10.0, 8.0, 2.0, 8.0)])


def test_rolling_mean_returns_to_exactly_zero(spark):
    demand_df = demand.zero_filled_demand(
        made_up.history(spark, A={"03-22": 1e12, "03-24": 0.7}), ANCHOR
    )
    means = column(demand_df, "mean_7d", by="tbl_dt")
    assert (len(means), means[march(23)], means[march(30)], means[ANCHOR]) == (
        10,
        5e11,
        0.7 / 7,
        0,
    )


def test_intermittent_forecast_smooths_sizes_and_intervals_separately(spark):
    history_df = made_up.history(
        spark, A={"03-01": 10, "03-03": 20, "03-15": 1, None: 99}, LONE={"03-01": 5}
    )
    assert_same_rows(
        demand.intermittent_forecast(history_df), [("A", 3, 10.0, 3.0, 10 / 3)]
    )


def test_day_factors_are_independent_of_product_mix(spark):
    products_df = made_up.make_products(
        spark, DAILY={"03-01": 10, "03-02": 30}, RARE={"03-01": 1}
    )
    assert_same_rows(
        demand.fit_day_factors(products_df), [(march(1), 2, 0.5), (march(2), 1, 1.5)]
    )


def test_bias_correction_uses_only_prior_weeks(spark):
    totals = [(10, 30.0, 10.0), (17, 5.0, 0.0), (31, 90.0, 10.0)]
    schema = "stock_code string, week_end date, sum_actual double, sum_forecast double"
    weekly_df = create_literal_df(
        spark, [("A", march(day), *sums) for day, *sums in totals], schema
    )
    bias_df = (
        backtest.running_bias_correction(weekly_df)
        .orderBy("week_end")
        .drop("stock_code", "week_end")
    )
    assert bias_df.collect() == [(1, 2, 10), (2, 2, 0), (2, 3, 20)]


def test_month_without_sales_is_assigned_none_tier(spark):
    migration_df = tuning.compute_tier_migration(
        made_up.history(spark, A={"01-05": 30, "03-05": 8})
    )
    assert_same_rows(
        migration_df, [(date(2024, 2, 1), "T1", "NONE", 1), (march(1), "NONE", "T2", 1)]
    )


def test_return_matches_latest_sale_to_same_customer_as_of_return_time(spark):
    hour = timedelta(hours=1)
    lines = [
        make_line("A", LAST_DAY - hour, invoice="9"),
        *(make_line("a", LAST_DAY, invoice=invoice) for invoice in ("10", "2", None)),
        make_line("A", LAST_DAY + hour, invoice="99"),
        make_line("A", LAST_DAY, quantity=-1, invoice="C1"),
        make_line("A", LAST_DAY - 2 * hour, quantity=-1, invoice="C2"),
        make_line("A", LAST_DAY, quantity=-1, invoice="C3", customer="other"),
    ]
    matches_df = quality.match_returns(
        made_up.make_input_df(spark, "invoice_lines", lines)
    )
    assert column(matches_df, "sale_invoice_no", by="invoice_no") == {
        "C1": "2",
        "C2": None,
        "C3": None,
    }

"""Tests for sales history, tiers, forecasts and backtests against hand-calculated values."""

from datetime import date, timedelta

import pytest

from stockcast import Settings
from stockcast.operators import backtest, forecast, history
from stockcast.session import create_literal_df
from tests import made_up
from tests.made_up import ANCHOR, INF, LAST_DAY, NAN, make_line
from tests.support import assert_same_rows, column


def make_daily_amounts(amounts):
    return {
        f"{date(2024, 3, 1) + timedelta(days=offset):%m-%d}": amount
        for offset, amount in enumerate(amounts)
    }


def test_daily_history_aggregates_valid_sales_by_normalized_code(spark):
    lines = [
        make_line("ab1", LAST_DAY, 1.5, 2),
        make_line("AB1 ", LAST_DAY, 4.0),
        make_line("AB1", None, 2.0),
        make_line("ab1\t", LAST_DAY, 9.0),
        *(make_line("AB1", LAST_DAY, 4.0, quantity) for quantity in (-1, 0, None)),
        *(make_line("AB1", LAST_DAY, price) for price in (0.0, -1.0, NAN, INF, None)),
        *(make_line(code, LAST_DAY) for code in (" ", "", None)),
    ]
    history_df = history.daily_history(
        made_up.make_input_df(spark, "invoice_lines", lines)
    )
    assert_same_rows(
        history_df, [("AB1", ANCHOR, 7.0), ("AB1", None, 2.0), ("AB1\t", ANCHOR, 9.0)]
    )


def test_anchor_is_latest_sale_date_across_products(spark):
    later = LAST_DAY + timedelta(days=3)
    lines = [
        make_line("A", LAST_DAY - timedelta(days=9)),
        make_line("B", LAST_DAY),
        make_line("A", later, quantity=-1),
    ]
    assert (
        history.anchor_date(
            history.sale_lines(made_up.make_input_df(spark, "invoice_lines", lines))
        )
        == ANCHOR
    )


def test_stats_use_lower_median_and_include_undated_sales(spark):
    products_df = made_up.make_products(
        spark,
        PAIR={"03-01": 10, None: 20},
        LONE={None: 30},
        FLAT=make_daily_amounts([0.1] * 3),
    )
    march_1 = date(2024, 3, 1)
    march_3 = date(2024, 3, 3)
    stats_df = history.product_stats(products_df)
    assert_same_rows(
        stats_df,
        [
            ("PAIR", 15.0, 10.0, 50**0.5, march_1, march_1, 2, "T2"),
            ("LONE", 30.0, 30.0, None, None, None, 1, "T1"),
            ("FLAT", 0.1, 0.1, 0.0, march_1, march_3, 3, "T3"),
        ],
    )
    assert column(stats_df, "stddev_daily_sales")["FLAT"] == 0


def test_tier_thresholds_are_inclusive_and_tolerate_float_error(spark):
    expected_tiers = {
        7.99: "T3",
        7.9999999999: "T2",
        8.0: "T2",
        29.99: "T2",
        30.0: "T1",
    }
    stats_df = create_literal_df(spark, zip(expected_tiers), "avg_daily_sales double")
    assert (
        column(history.assign_tier(stats_df), "tier", by="avg_daily_sales")
        == expected_tiers
    )


def test_outliers_are_capped_only_with_at_least_twenty_sales_days(spark):
    products_df = made_up.make_products(
        spark,
        LONG=make_daily_amounts([*range(1, 20), 1000]),
        SHORT=make_daily_amounts([*range(1, 19), 1000]),
    )
    outliers_df = forecast.capped_history(products_df).filter("daily_sales = 1000")
    assert column(outliers_df, "capped_sales") == {"LONG": 19, "SHORT": 1000}


def test_weekday_median_is_not_interpolated(spark):
    products_df = made_up.make_products(
        spark, A={"01-01": 10, "01-08": 20, "01-02": 5}, B={"01-01": 100}
    )
    medians_df = forecast.dow_median(forecast.expand_weekdays(products_df)).select(
        "stock_code", "dow", "dow_median"
    )
    assert medians_df.count() == 14
    assert_same_rows(
        medians_df.dropna(), [("A", 2, 10.0), ("A", 3, 5.0), ("B", 2, 100.0)]
    )


def test_forecast_scales_weekday_median_by_trend_and_month_factors(spark):
    products_df = made_up.make_products(
        spark,
        RISING={"03-29": 10, "03-30": 20, "03-31": 30},
        CLIPPED={"03-29": 1, "03-30": 2, "03-31": 9},
        FALLING={"03-29": 90, "03-30": 50, "03-31": 10},
        ONE_DAY={"03-31": 8},
        IN_WINDOW={"02-15": 10, "03-31": 20},
        PAST_WINDOW={"02-14": 10, "03-31": 20},
        RETIRED={"01-10": 30},
        UNDATED={None: 12},
    )
    by_product = forecast.forecast(products_df, ANCHOR).groupBy(
        "stock_code", "tier", "trend_factor", "month_factor"
    )
    sunday_monday_df = by_product.pivot("dow", [1, 2]).sum("forecast")
    assert_same_rows(
        sunday_monday_df,
        [
            ("RISING", "T2", 1.5, 1.0, 45.0, 30.0),
            ("CLIPPED", "T3", 1.5, 1.0, 13.5, 3.0),
            ("FALLING", "T1", 0.5, 1.0, 5.0, 25.0),
            ("ONE_DAY", "T2", 1.0, 1.0, 8.0, 8.0),
            ("IN_WINDOW", "T2", 2.0, 2.0, 80.0, 40.0),
            ("PAST_WINDOW", "T2", 1.0, 2.0, 40.0, 20.0),
            ("RETIRED", "T1", 1.0, None, 30.0, 30.0),
            ("UNDATED", "T2", 1.0, None, 12.0, 12.0),
        ],
    )


def test_slope_is_positive_for_falling_sales(spark):
    products_df = made_up.make_products(
        spark, FALLING={"03-29": 90, "03-30": 40}, LONE={"03-31": 1}
    )
    assert_same_rows(
        forecast.fit_trend_lines(products_df, ANCHOR), [("FALLING", 2, 50.0, -10.0)]
    )


def test_backtest_evaluates_last_seven_days(spark):
    products_df = made_up.make_products(
        spark,
        STEADY={"03-17": 10, "03-24": 20, "03-31": 15},
        NEW={"03-25": 12},
        SURGE={"03-24": 1, "03-31": 10},
        SLUMP={"03-24": 2000, "03-31": 1},
        GONE={"03-24": 5, None: 5},
    )
    accuracy_df = backtest.forecast_accuracy(products_df, ANCHOR)
    assert_same_rows(
        accuracy_df.select("stock_code", "sum_forecast", "wape", "bias_correction"),
        [
            ("STEADY", 10.0, 1 / 3, 1.5),
            ("NEW", 0.0, 1.0, 1.0),
            ("SURGE", 1.0, 0.9, 3.0),
            ("SLUMP", 2e3, 1999.0, 0.5),
        ],
    )


def test_bias_correction_is_clipped(spark):
    expected = {0.1: 0.5, 0.5: 0.5, 1.0: 1.0, 3.0: 3.0, 10.0: 3.0}
    totals_df = create_literal_df(
        spark,
        [(sales, 1.0) for sales in expected],
        "sum_actual double, sum_forecast double",
    )
    assert (
        column(backtest.bias_correction(totals_df), "bias_correction", by="bias_raw")
        == expected
    )


def test_model_and_backtest_apply_custom_settings(spark):
    cfg = Settings(
        t1_min_daily=15, t1_trend_clip=(0.9, 1.2), holdout_days=1, bias_clip=(0.8, 1.25)
    )
    products_df = made_up.make_products(
        spark, RISING={"03-24": 10, "03-30": 20, "03-31": 30}
    )
    assert forecast.fit_model(products_df, ANCHOR, cfg).select(
        "tier", "trend_factor"
    ).first() == ("T1", 1.2)
    assert backtest.forecast_accuracy(products_df, ANCHOR, cfg).select(
        "test_days", "bias_correction"
    ).first() == (1, 1.25)


@pytest.mark.parametrize(
    "setting",
    [
        {"cap_percent": 0},
        {"holdout_days": 0},
        {"bias_clip": (3, 1)},
        {"t2_min_daily": 31},
        {"amber_min": 81},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)

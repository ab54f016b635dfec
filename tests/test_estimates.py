"""Tests that sketch estimates stay within their error bounds of the exact counts and ranks."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from stockcast.operators import sketches
from stockcast.queries import reports
from stockcast.queries.sql import build_statement
from tests.support import column, load_database


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, query):
    return {row[0]: row[1:] for row in load_database(data_dir).sql(query).fetchall()}


def about(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def assert_near_rank(value, sorted_values, quantile, one_part_in):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 1 + len(sorted_values) / one_part_in
    assert min_rank <= max_rank, f"{value} does not occur"
    assert (
        min_rank - tolerance
        <= math.ceil(quantile * len(sorted_values))
        <= max_rank + tolerance
    )


def test_monthly_distinct_counts(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        """SELECT CAST(date_trunc('month', invoice_date) AS DATE), count(*),
                  count(DISTINCT stock_code), count(DISTINCT customer_id), count(DISTINCT invoice_no)
           FROM invoice_lines GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:] for row in reports.approx_data_shape(spark, data_dir).collect()
    }
    assert actual == {
        month: (n_rows, *map(about, distinct))
        for month, (n_rows, *distinct) in expected.items()
    }


def test_customers_of_out_of_stock_products(spark, data_dir):
    expected = query_exact_values(
        data_dir,
        f"""SELECT s.country, count(*), sum(line_revenue), count(DISTINCT customer_id)
            FROM ({build_statement("sale_lines")}) AS s JOIN ({build_statement("oos_kpis")}) AS k USING (stock_code)
            WHERE is_oos AND tbl_dt >= observation_date - 45 GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:]
        for row in reports.approx_customers_affected(spark, data_dir).collect()
    }
    assert expected
    assert actual == {
        country: (n, pytest.approx(revenue), about(n_customers))
        for country, (n, revenue, n_customers) in expected.items()
    }


def test_revenue_percentiles(spark, data_dir):
    sales_by_tier = query_exact_values(
        data_dir,
        f"""SELECT coalesce(tier, 'ALL'), list(daily_sales)
            FROM ({build_statement("daily_history")}) JOIN ({build_statement("product_stats")}) USING (stock_code)
            GROUP BY ROLLUP (tier)""",
    )
    actual = reports.approx_sales_percentiles(spark, data_dir).collect()
    assert {row.tier: row.n_rows for row in actual} == {
        tier: len(sales) for tier, (sales,) in sales_by_tier.items()
    }
    for row in actual:
        sorted_sales = sorted(sales_by_tier[row.tier][0])
        for percentile in (25, 50, 75, 95):
            assert_near_rank(
                row[f"p{percentile}"], sorted_sales, percentile / 100, one_part_in=1000
            )


def test_backtest_headline_median_wape(spark, data_dir):
    wape_by_product = query_exact_values(
        data_dir,
        f"SELECT stock_code, wape FROM ({build_statement('forecast_accuracy')})",
    )
    wapes = sorted(
        round(wape, 9) for (wape,) in wape_by_product.values() if wape is not None
    )
    summary = reports.backtest_headline(spark, data_dir).first()
    assert summary.n_products == len(wape_by_product)
    assert summary.pct_wape_under_50 == pytest.approx(
        sum(round(wape, 6) < 0.5 for wape in wapes) / len(wapes)
    )
    assert_near_rank(round(summary.median_wape, 9), wapes, 0.5, one_part_in=10_000)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"SELECT stock_code, count(*) FROM ({build_statement('product_lines')}) GROUP BY 1",
    )
    total = sum(n_lines for (n_lines,) in exact_counts.values())
    actual = reports.approx_hot_products(spark, data_dir).collect()
    assert {row.stock_code for row in actual} >= {
        code for code, (n,) in exact_counts.items() if n >= total / 1000
    }
    for code, est_lines, total_lines in actual:
        assert total_lines == total
        assert exact_counts[code][0] >= total / 2000
        assert abs(est_lines - exact_counts[code][0]) <= total / 2000


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    code = F.expr(
        "CASE WHEN id % 1000 = 1 THEN 'just' WHEN id % 2002 = 2 THEN 'not' ELSE string(id) END"
    )
    lines_df = spark.range(400_000, numPartitions=2).select(code.alias("stock_code"))
    assert column(sketches.find_heavy_hitters(lines_df), "est_lines") == {
        "JUST": pytest.approx(400, abs=200)
    }


def test_empty_input(spark, empty_dir):
    assert reports.backtest_headline(spark, empty_dir).collect() == [(None, None, 0)]
    assert reports.approx_sales_percentiles(spark, empty_dir).isEmpty()
    assert reports.approx_hot_products(spark, empty_dir).isEmpty()
    assert reports.approx_customers_affected(spark, empty_dir).isEmpty()

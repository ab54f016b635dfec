"""Test that the number of tasks scales with the input while task sizes stay bounded."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stockcast import partitioning
from stockcast.learning import demand, unconstrained
from stockcast.learning.stockout_risk import build_risk_examples
from stockcast.operators import history
from stockcast.operators.balance import daily_balances
from stockcast.operators.inventory import compare_sales_to_stock
from stockcast.operators.quality import compute_returns_and_duplicates_impact
from stockcast.plans.screening import write_validated_lines
from stockcast.queries.common import invoice_lines, load_series_and_anchor, stock_counts
from stockcast.session import preferring
from stockcast.sources.scratch import materialize
from tests.made_up import ANCHOR
from tests.support import assert_same_rows

ROWS_PER_TASK = 500
N_PRODUCTS = 600
BYTES_PER_TASK = 32 * 1024
N_STORED = N_PRODUCTS * 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_product_days(spark, n_days, date_col, amount_col, every=1):
    """Build one constant-amount row per product for each of ``n_days`` dates ending on the anchor date."""
    return spark.range(N_PRODUCTS * n_days).selectExpr(
        f"concat('P', id % {N_PRODUCTS}) AS stock_code",
        f"date_sub(DATE '{ANCHOR}', int(id div {N_PRODUCTS}) * {every}) AS {date_col}",
        f"10D AS {amount_col}",
    )


def make_sales_and_counts(spark, n_days, every=1):
    sales_df = make_product_days(spark, n_days, "tbl_dt", "daily_sales", every)
    return sales_df, make_product_days(
        spark, n_days, "observation_date", "current_balance", every
    )


def assert_task_sizes_bounded(df, n_rows):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK


def test_task_sizing_accounts_for_gap_filled_days(spark):
    calendar = [ANCHOR - timedelta(days=offset) for offset in reversed(range(21))]
    grid_df = unconstrained.build_trading_day_grid(
        *make_sales_and_counts(spark, 2, every=20), calendar
    )
    assert_task_sizes_bounded(unconstrained.demand_examples(grid_df), N_PRODUCTS * 21)


def test_risk_features_have_bounded_task_sizes(spark):
    assert_task_sizes_bounded(
        build_risk_examples(*make_sales_and_counts(spark, 20)), N_PRODUCTS * 20
    )


def test_only_hot_keys_are_aggregated_before_shuffle_and_all_duplicates_are_counted(
    spark, capsys
):
    df = spark.range(6_000).selectExpr(
        "if(id < 3000, NULL, string(id % 501)) AS code",
        "if(id < 3000, if(id % 2 = 0, 0D, -0D), array(0D, -0D, double('NaN'), NULL)[id % 4]) AS price",
    )
    aggregated_df = partitioning.aggregate_duplicates(df, df.columns, F.count("*"))
    aggregated_df.explain()
    plan_steps = re.findall("Exchange|partial_count", capsys.readouterr().out)
    assert plan_steps == ["partial_count", "Exchange", "Exchange", "partial_count"]
    assert_same_rows(aggregated_df, df.groupBy(df.columns).count())


def test_validated_lines_are_written_without_sort_buffering(spark, tmp_path):
    lines_df = spark.range(0, 600, numPartitions=2).selectExpr(
        "if(id % 5 = 0, NULL, 'A') AS stock_code",
        "int(id % 3 - 1) AS quantity",
        "double(id % 2) AS unit_price",
        f"TIMESTAMP_NTZ '{ANCHOR}' AS invoice_date",
    )
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("screening", "screening")
    try:
        validated_df = write_validated_lines(lines_df, f"{tmp_path}/lines")
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("screening")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [
        jvm_context.statusStore().lastStageAttempt(stage).peakExecutionMemory()
        for stage in stages
    ] == [0]
    expected_counts = [
        ("kept", 80),
        ("no_product", 20),
        ("no_price", 100),
        ("returned", 200),
        ("no_quantity", 200),
    ]
    assert_same_rows(validated_df.groupBy("outcome").count(), expected_counts)


def test_forecast_features_have_bounded_task_sizes(spark, tmp_path):
    lines_df = make_product_days(spark, 20, "invoice_date", "unit_price").withColumns(
        {
            "quantity": F.lit(1),
            "invoice_date": F.col("invoice_date").cast("timestamp_ntz"),
        }
    )
    lines_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert_task_sizes_bounded(
        demand.build_demand_examples(*load_series_and_anchor(spark, str(tmp_path))),
        N_PRODUCTS * 20,
    )


def test_duplicate_lines_are_counted_after_shuffle_with_bounded_task_sizes(
    spark, capsys
):
    lines_df = spark.range(12_000).selectExpr(
        "string(id % 10000) AS invoice_no",
        "'A' AS stock_code",
        "string(NULL) AS description",
        "if(id % 10 = 0, -1, 1) AS quantity",
        f"TIMESTAMP_NTZ '{ANCHOR}' AS invoice_date",
        "1D AS unit_price",
        "'K' AS customer_id",
        "'X' AS country",
    )
    impact_df = compute_returns_and_duplicates_impact(materialize(lines_df))
    impact_df.explain()
    plan = capsys.readouterr().out
    _, _, first_shuffle = plan.split("Exchange")
    assert "Aggregate" not in first_shuffle
    assert (
        12_000 / int(re.search(r"(\d+)\), REPARTITION_BY_NUM", first_shuffle)[1])
        <= 2 * ROWS_PER_TASK
    )
    assert_same_rows(impact_df, [("A", 10_800.0, 1_800.0, 1_000.0, 8_000.0)])


def test_sales_to_stock_comparison_has_bounded_task_sizes(spark):
    comparison_df = compare_sales_to_stock(*make_sales_and_counts(spark, 20))
    assert_task_sizes_bounded(comparison_df, N_PRODUCTS * 19)
    metrics_df = comparison_df.select(
        F.datediff("tbl_dt", "counted_on"), "sold_since_count", "oversold"
    )
    assert metrics_df.distinct().collect() == [(1, 10.0, False)]


@pytest.fixture
def many_tasks_dir(spark, tmp_path, monkeypatch):
    """Write an invoice line and stock count per product-day, enough for far more tasks than shuffle partitions."""
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", BYTES_PER_TASK)
    data_dir = f"{tmp_path}/100% of sales"
    product_days_df = make_product_days(
        spark, N_STORED // N_PRODUCTS, "day", "amount"
    ).withColumns(
        {
            "id": F.xxhash64("stock_code", "day"),
            "at": F.col("day").cast("timestamp_ntz"),
        }
    )
    tables = {
        "invoice_lines": [
            "1 AS quantity",
            "at AS invoice_date",
            "abs(id % 99999989) / 1000D + 1 AS unit_price",
        ],
        "stock_counts": [
            "id AS reading_id",
            "day AS observation_date",
            "10D AS current_balance",
            "at AS received_at",
        ],
    }
    for name, columns in tables.items():
        writer = product_days_df.selectExpr("stock_code", *columns).write.option(
            "parquet.block.size", BYTES_PER_TASK // 2
        )
        writer.parquet(f"{data_dir}/{name}.parquet")
    with preferring(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield data_dir


def observe_task_sizes(df, observation):
    """Return ``df`` with an observation that records the total row count and the maximum rows per task."""
    partition_row_number = F.monotonically_increasing_id() % 2**33 + 1
    return df.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.max(partition_row_number).alias("most"),
    )


def assert_observed_task_sizes_bounded(*observations):
    assert [observation.get["n_rows"] for observation in observations] == [
        N_STORED
    ] * len(observations)
    assert (
        max(observation.get["most"] for observation in observations)
        <= BYTES_PER_TASK / 8
    )


def test_scans_and_daily_aggregations_have_bounded_task_sizes(spark, many_tasks_dir):
    observations = [Observation() for _ in range(4)]
    original_conf = spark.conf.getAll
    sales_df = history.daily_history(
        observe_task_sizes(invoice_lines(spark, many_tasks_dir), observations[0])
    )
    balances_df = daily_balances(
        observe_task_sizes(stock_counts(spark, many_tasks_dir), observations[1])
    )
    assert (
        build_risk_examples(
            observe_task_sizes(sales_df, observations[2]),
            observe_task_sizes(balances_df, observations[3]),
        ).count()
        == N_STORED
    )
    assert_observed_task_sizes_bounded(*observations)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("summed", [history.daily_history, history.stored_history])
def test_history_aggregation_has_bounded_task_sizes_with_or_without_materialization(
    spark, many_tasks_dir, summed
):
    observation = Observation()
    sales_df = summed(
        observe_task_sizes(invoice_lines(spark, many_tasks_dir), observation)
    )
    comparison_df = compare_sales_to_stock(
        sales_df, daily_balances(stock_counts(spark, many_tasks_dir))
    )
    assert comparison_df.count() == N_STORED - N_PRODUCTS
    assert_observed_task_sizes_bounded(observation)

"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and retries."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockcast.operators.inventory import sum_sales_after_readings
from stockcast.operators.planning import forecast_weekday_demand
from stockcast.queries import streams
from stockcast.queries.common import load_series_and_anchor
from stockcast.schemas import INPUT_TABLES, to_ddl
from stockcast.session import create_literal_df
from stockcast.sources.inputs import input_path, read_input
from stockcast.sources.scratch import materialize, create_scratch_dir
from stockcast.sources.tables import Table
from stockcast.streaming import combined, monitoring, sales, stock
from stockcast.streaming.replay import Feed, replay
from tests import made_up
from tests.made_up import ANCHOR, LAST_DAY, make_line
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    load_database,
    outage,
)

SPLIT_FRACTIONS = (0.3, 0.6)


def make_out_of_order_feed(spark, data_dir, table):
    """Build a feed that gives every row, including duplicates, an independent random arrival time."""
    arrival = F.expr(
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(rand(5) * 100))"
    )
    path = f"{create_scratch_dir(spark, 'feed')}/{table}"
    read_input(spark, data_dir, table).withColumn("arrival", arrival).write.parquet(
        path
    )
    return Feed(
        path, to_ddl({**INPUT_TABLES[table], "arrival": "timestamp_ntz"}), "arrival"
    )


def with_batch_retries(job):
    """Wrap a job to process every micro-batch twice, simulating a crash between the write and the commit."""

    def wrapper(*args):
        *sources, job_dir = args
        streaming_job = job(*(source.drop("arrival") for source in sources), job_dir)

        def process_batch_twice(batch_df, batch_id):
            streaming_job.on_batch(batch_df, batch_id)
            streaming_job.on_batch(batch_df, batch_id)

        return replace(streaming_job, on_batch=process_batch_twice)

    return wrapper


@pytest.mark.parametrize(
    ("name", "job", "tables"),
    [
        ("stream_daily_history", sales.live_history, ["invoice_lines"]),
        ("stream_recent_sales", sales.live_recent_sales, ["invoice_lines"]),
        ("stream_distinct_lines", sales.live_distinct_lines, ["invoice_lines"]),
        ("stream_latest_balance", stock.live_balances, ["stock_counts"]),
        ("stream_run_failures", monitoring.live_failure_rates, ["run_log"]),
        (
            "stream_sales_at_zero_stock",
            combined.live_sales_at_zero_stock,
            ["invoice_lines", "stock_counts"],
        ),
        ("oos_kpis", combined.live_kpis, ["invoice_lines", "stock_counts"]),
    ],
)
def test_result_is_independent_of_arrival_order_and_batch_retries(
    spark, awkward_dir, name, job, tables
):
    feeds = [make_out_of_order_feed(spark, awkward_dir, table) for table in tables]
    result_df = replay(spark, with_batch_retries(job), *feeds, cuts=SPLIT_FRACTIONS)
    assert_matches_statement(result_df, load_database(awkward_dir), name)


def test_alerts_are_deduplicated_across_batches(spark, awkward_dir):
    job = partial(
        stock.live_alerts,
        demand=materialize(
            forecast_weekday_demand(*load_series_and_anchor(spark, awkward_dir))
        ),
    )
    alerts_df = replay(
        spark,
        with_batch_retries(job),
        make_out_of_order_feed(spark, awkward_dir, "stock_counts"),
        cuts=SPLIT_FRACTIONS,
    )
    assert_matches_statement(alerts_df, load_database(awkward_dir), "stream_oos_alerts")


def test_color_state_persists_across_restarts_and_empty_batches(spark, awkward_dir):
    feed = Feed(
        input_path(awkward_dir, "stock_counts"),
        to_ddl(INPUT_TABLES["stock_counts"]),
        "received_at",
    )
    events_df = replay(
        spark,
        with_batch_retries(stock.live_color_changes),
        feed,
        cuts=(0, *SPLIT_FRACTIONS),
    )
    assert_matches_statement(
        events_df, load_database(awkward_dir), "stream_color_changes"
    )


def test_streaming_kpis_match_batch_kpis(spark, small_dir):
    assert_matches_statement(
        streams.stream_kpi_refresh(spark, small_dir),
        load_database(small_dir),
        "oos_kpis",
    )


def test_job_resumes_from_checkpoint_after_mid_batch_failure(spark, tmp_path):
    lines_df = made_up.make_input_df(
        spark, "invoice_lines", [make_line("A", LAST_DAY, 2.0)]
    )
    input_dir = f"{tmp_path}/inbox"
    lines_df.write.parquet(input_dir)
    streaming_job = sales.live_history(
        spark.readStream.schema(lines_df.schema).parquet(input_dir), f"{tmp_path}/job"
    )
    streaming_job.catch_up()
    assert_same_rows(streaming_job.read(), [("A", ANCHOR, 2.0, 1)])

    lines_df.write.mode("append").parquet(input_dir)
    with outage(Table, "set_note", lambda _, name, text: name == "merges/done/1"):
        with pytest.raises(StreamingQueryException, match="Outage"):
            streaming_job.catch_up()
    streaming_job.catch_up()
    assert_same_rows(streaming_job.read(), [("A", ANCHOR, 4.0, 2)])


def test_sales_window_after_reading_excludes_start_and_includes_end(spark):
    received_at = LAST_DAY + timedelta(hours=10)
    epsilon = timedelta(microseconds=1)
    day = timedelta(days=1)
    timestamps = [
        received_at - epsilon,
        received_at,
        received_at + epsilon,
        received_at + day,
        received_at + day + epsilon,
    ]
    sales_rows = [
        ("A", timestamp, 1, 10.0**power) for power, timestamp in enumerate(timestamps)
    ]
    result_df = sum_sales_after_readings(
        create_literal_df(
            spark,
            sales_rows,
            "stock_code string, at timestamp_ntz, n_lines long, revenue double",
        ),
        create_literal_df(
            spark,
            [("A", received_at, 7)] * 2,
            "stock_code string, at timestamp_ntz, reading_id long",
        ),
    )
    assert_same_rows(
        result_df.select(combined.MATCH_COLUMNS),
        [(7, "A", 2, 1100.0, received_at + epsilon)],
    )

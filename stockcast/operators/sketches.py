"""Approximate aggregations using mergeable sketches, for tables too large for exact distinct counts and ranks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import in_last_days, month_start
from stockcast.functions.rules import tier_of
from stockcast.operators.history import normalize_key
from stockcast.sources.scratch import materialize

# 2**15 HyperLogLog registers take 16 KB and give a standard error of 0.6%.
DISTINCT_REGISTER_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4_000
SALES_PERCENTILES = (25, 50, 75, 95)
# Merge the per-task frequent-item sketches in this many groups so that no single task reads them all.
MERGE_GROUPS = 256


def approx_distinct(column: str) -> Column:
    """Return an aggregate expression for the approximate count of distinct non-null values."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_REGISTER_BITS))


def profile_lines_by_month(lines: DataFrame) -> DataFrame:
    """Count lines per month, with approximate distinct counts of raw product codes, customers and invoices."""
    return lines.groupBy(month_start("invoice_date").alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        approx_distinct("stock_code").alias("products"),
        approx_distinct("customer_id").alias("customers"),
        approx_distinct("invoice_no").alias("invoices"),
    )


def estimate_sales_percentiles(
    history: DataFrame, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily revenue percentiles per tier, with an overall rollup row labeled ALL."""
    tier = tier_of(F.avg("daily_sales").over(Window.partitionBy("stock_code")), cfg)
    fractions = [percent / 100 for percent in SALES_PERCENTILES]
    percentile_cols = (
        F.col("estimates")[index].alias(f"p{percent}")
        for index, percent in enumerate(SALES_PERCENTILES)
    )
    return (
        history.withColumn("tier", tier)
        .rollup("tier")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("daily_sales", fractions, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            F.coalesce("tier", F.lit("ALL")).alias("tier"), "n_rows", *percentile_cols
        )
    )


def find_heavy_hitters(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return all products with at least ``1 / inverse_support`` of the lines, and none below half that share.

    The sketches are sized to keep the count error below a quarter of the support threshold.
    Filtering at three quarters of the threshold therefore gives both guarantees in a single scan.
    """
    top_k = F.expr(
        f"approx_top_k(stock_code, {8 * inverse_support}, {20 * inverse_support})"
    )
    partial_counts = materialize(
        normalize_key(lines)
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(top_k.alias("leaders"), F.count("*").alias("n_lines"))
    )
    total_lines = partial_counts.agg(F.sum("n_lines")).first()[0] or 0
    return (
        partial_counts.select(F.inline("leaders").alias("stock_code", "est_lines"))
        .groupBy("stock_code")
        .agg(F.sum("est_lines").alias("est_lines"))
        .filter(F.col("est_lines") >= 0.75 * total_lines / inverse_support)
        .withColumn("total_lines", F.lit(total_lines).cast("long"))
    )


def estimate_affected_customers(
    sales: DataFrame, kpis: DataFrame, cfg: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trend-window sales of currently out-of-stock products by country, with approximate customer counts."""
    # Materialize so the size is known. Spark broadcasts the product list if it is small. Otherwise it
    # reshuffles both sides, which lets skew join optimization split a product that dominates the sales.
    out_of_stock = materialize(
        kpis.filter("is_oos").select("stock_code", "observation_date")
    )
    as_of = out_of_stock.agg(F.max("observation_date")).first()[0]
    return (
        sales.filter(in_last_days(F.col("tbl_dt"), as_of, cfg.trend_days + 1))
        .join(out_of_stock, "stock_code", "left_semi")
        .groupBy("country")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("line_revenue").alias("revenue"),
            approx_distinct("customer_id").alias("customers"),
        )
    )

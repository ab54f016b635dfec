"""Data quality reports on rejected lines, product code variants, returns, duplicates and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.cleaning import (
    has_valid_price,
    has_product_code,
    classify_line,
    line_value,
    normalize_product_code,
)
from stockcast.functions.numeric import safe_divide, round_float_noise
from stockcast.operators.history import (
    HISTORY_KEY,
    drop_null_dates,
    normalize_key,
    sale_lines,
    filter_valid_sales,
)
from stockcast.operators.ordering import add_preceding_max
from stockcast.partitioning import aggregate_duplicates
from stockcast.schemas import LINE_FIELDS
from stockcast.sources.scratch import materialize


def validate_lines(lines: DataFrame) -> DataFrame:
    """Tag each line with its validation ``outcome``. Only valid lines get a normalized code and ``line_revenue``."""
    is_valid = F.col("outcome") == "kept"
    return lines.withColumn("outcome", classify_line()).withColumns(
        {
            "stock_code": F.when(is_valid, normalize_product_code()).otherwise(
                F.col("stock_code")
            ),
            "line_revenue": F.when(is_valid, line_value()),
            "tbl_dt": F.to_date("invoice_date"),
        }
    )


def summarize_validation(validated_lines: DataFrame) -> DataFrame:
    """Aggregate line counts and revenue by date and validation outcome."""
    by_outcome = validated_lines.groupBy("tbl_dt", "outcome")
    return by_outcome.agg(
        F.count("*").alias("n_lines"), F.sum("line_revenue").alias("revenue")
    )


def find_code_variants(lines: DataFrame) -> DataFrame:
    """List the raw variants of each normalized product code that has more than one."""
    product_window = Window.partitionBy("stock_code")
    return (
        lines.filter(has_product_code())
        .groupBy(F.col("stock_code").alias("raw_code"))
        .agg(F.count("*").alias("n_lines"))
        .select(
            normalize_product_code("raw_code").alias("stock_code"),
            "raw_code",
            "n_lines",
        )
        .withColumns(
            {
                "line_share": F.col("n_lines") / F.sum("n_lines").over(product_window),
                "is_clean": F.col("raw_code") == F.col("stock_code"),
                "n_spellings": F.count("*").over(product_window),
            }
        )
        .filter(F.col("n_spellings") > 1)
        .drop("n_spellings")
    )


def compute_returns_and_duplicates_impact(lines: DataFrame) -> DataFrame:
    """Compare each product's gross revenue, as counted in the history, with revenue net of duplicates and returns."""
    priced_lines = lines.filter(
        (F.col("quantity") != 0) & has_valid_price() & has_product_code()
    )
    sale_value = F.greatest(line_value(), F.lit(0.0))
    returned_value = F.greatest(-line_value(), F.lit(0.0))
    return (
        aggregate_duplicates(
            priced_lines.select(*LINE_FIELDS),
            list(LINE_FIELDS),
            F.count("*").alias("copies"),
        )
        .groupBy(normalize_product_code().alias("stock_code"))
        .agg(
            round_float_noise(F.sum(sale_value * F.col("copies"))).alias(
                "gross_revenue"
            ),
            round_float_noise(F.sum(sale_value * (F.col("copies") - 1))).alias(
                "repeated_revenue"
            ),
            round_float_noise(F.sum(returned_value)).alias("returned_value"),
            round_float_noise(F.sum(sale_value) - F.sum(returned_value)).alias(
                "net_revenue"
            ),
        )
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before the return time.

    This as-of join unions sales and returns into one timeline per customer and product, which avoids
    the fan-out of joining each return to every earlier purchase.
    """
    buyer_key = ["stock_code", "customer_id"]
    event_key = [*buyer_key, "invoice_date"]
    keyed_lines = normalize_key(lines).filter(
        F.isnotnull("customer_id") & F.isnotnull("invoice_date")
    )
    returns = keyed_lines.filter(F.col("quantity") < 0)
    returns = materialize(returns.select("invoice_no", "quantity", *event_key))
    # The materialized join keys have a known size and no skew, so Spark can broadcast them or split skewed sales partitions.
    sales = filter_valid_sales(keyed_lines).join(
        materialize(returns.select(buyer_key).distinct()), buyer_key, "left_semi"
    )

    timeline = (
        sales.select(*event_key, F.struct("invoice_date", "invoice_no").alias("sale"))
        .unionByName(returns.select(event_key), allowMissingColumns=True)
        .groupBy(*event_key, F.isnull("sale").alias("is_return"))
        .agg(F.max("sale").alias("sale"))
    )
    matches = add_preceding_max(
        timeline, buyer_key, ["invoice_date", "is_return"], F.col("sale"), "match"
    )
    return returns.join(matches.filter("is_return"), event_key, "left").select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        F.col("invoice_date").alias("returned_at"),
        F.col("match.invoice_no").alias("sale_invoice_no"),
        F.col("match.invoice_date").alias("sold_at"),
    )


def profile_late_arrivals(lines: DataFrame) -> DataFrame:
    """Aggregate revenue by ingestion lag in days, with the cumulative share ingested within each lag."""
    lag_days = F.datediff(F.to_date("ingested_at"), "tbl_dt").alias("lag_days")
    # These unpartitioned windows run over only one row per distinct lag.
    running_window = Window.orderBy("lag_days")
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        drop_null_dates(sale_lines(lines))
        .groupBy(lag_days)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("line_revenue").alias("revenue"),
            F.count_distinct(*HISTORY_KEY).alias("history_rows"),
        )
        .withColumn(
            "cum_share",
            safe_divide(
                F.sum("revenue").over(running_window),
                F.sum("revenue").over(global_window),
            ),
        )
    )

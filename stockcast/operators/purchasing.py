"""Plan today's supplier orders from purchase order history.

Lots are aggregated by product and date or lead time before any join or window, so the date range bounds rows per product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.functions.dates import DAYS_PER_WEEK, Day, to_date_column
from stockcast.functions.numeric import is_finite, round_float_noise
from stockcast.operators.history import normalize_key
from stockcast.operators.planning import demand_on
from stockcast.sources.scratch import materialize


def clean_lots(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated lots with a product code and a finite, positive amount, adding ``ordered_on`` and ``delivered_on``."""
    lots = normalize_key(deliveries.filter((F.col("amount") > 0) & is_finite("amount")))
    date_cols = F.to_date("ordered_at").alias("ordered_on"), F.to_date(
        "delivered_at"
    ).alias("delivered_on")
    return (
        lots.select("delivery_id", "stock_code", *date_cols, "amount")
        .distinct()
        .drop("delivery_id")
    )


def compute_lead_times(lots: DataFrame, as_of: Day) -> DataFrame:
    """Compute ``lead_days`` per product: the lower median lead time of lots delivered on or before ``as_of``."""
    lead_time = F.datediff("delivered_on", "ordered_on")
    delivered_lots = lots.filter(
        (F.col("delivered_on") <= to_date_column(as_of)) & (lead_time >= 0)
    )
    product_window = Window.partitionBy("stock_code")
    return (
        delivered_lots.groupBy("stock_code", lead_time.alias("wait"))
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(product_window.orderBy("wait"))
            >= F.sum("count").over(product_window),
        )
        .filter("past_half")
        .groupBy("stock_code")
        .agg(F.min("wait").alias("lead_days"))
    )


def compute_open_orders(lots: DataFrame, as_of: Day) -> DataFrame:
    """Compute ``on_order`` per product: the amount ordered but not delivered by ``as_of``, regardless of order age."""
    is_outstanding = F.isnull("delivered_on") | (
        F.col("delivered_on") > to_date_column(as_of)
    )
    open_orders = lots.filter(
        (F.col("ordered_on") <= to_date_column(as_of)) & is_outstanding
    )
    return open_orders.groupBy("stock_code").agg(F.sum("amount").alias("on_order"))


def compute_stock_on_hand(
    balance: DataFrame, history: DataFrame, lots: DataFrame
) -> DataFrame:
    """Compute ``on_hand``: the counted balance plus deliveries minus sales since the stock count, floored at 0."""
    receipts = lots.groupBy("stock_code", F.col("delivered_on").alias("day")).agg(
        F.sum("amount").alias("change")
    )
    stock_movements = receipts.union(
        history.select("stock_code", "tbl_dt", -F.col("daily_sales"))
    )
    is_since_count = (F.col("day") > F.col("counted_on")) & (
        F.col("day") <= F.col("observation_date")
    )
    stock_level = F.col("current_balance") + F.sum(
        F.when(is_since_count, F.col("change")).otherwise(0.0)
    )
    by_product = balance.join(stock_movements, "stock_code", "left").groupBy(
        "stock_code", "current_balance"
    )
    return by_product.agg(
        F.greatest(round_float_noise(stock_level), F.lit(0.0)).alias("on_hand")
    ).drop("current_balance")


def _demand_over_horizon(n_days: Column, as_of: Day) -> Column:
    """Sum demand over the ``n_days`` after ``as_of``, weighting each weekday by its number of occurrences."""
    return sum(
        demand_on(F.date_add(to_date_column(as_of), offset))
        * F.floor((n_days - offset + DAYS_PER_WEEK) / DAYS_PER_WEEK)
        for offset in range(1, DAYS_PER_WEEK + 1)
    )


def plan_supplier_orders(
    balance: DataFrame,
    demand: DataFrame,
    history: DataFrame,
    deliveries: DataFrame,
    as_of: Day,
    cfg: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the ``order_qty`` that covers lead time plus top-up days for each product with a stock count.

    ``demand`` is the output of ``planning.forecast_weekday_demand``. Stock on hand and open orders are
    subtracted. Products with no past deliveries default to a lead time of zero.
    """
    lots = materialize(clean_lots(deliveries))
    shortfall = round_float_noise(
        F.col("demand") - F.col("on_hand") - F.col("on_order")
    )
    return (
        compute_stock_on_hand(balance, history, lots)
        .join(compute_lead_times(lots, as_of), "stock_code", "left")
        .join(compute_open_orders(lots, as_of), "stock_code", "left")
        .join(demand, "stock_code", "left")
        .fillna(0, ["lead_days", "on_order"])
        .withColumn(
            "demand", _demand_over_horizon(F.col("lead_days") + cfg.topup_days, as_of)
        )
        .select("stock_code", "lead_days", "on_hand", "on_order", "demand")
        .withColumn("order_qty", F.ceil(F.greatest(shortfall, F.lit(0.0))))
    )

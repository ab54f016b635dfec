"""Cleaning and validation rules for product codes, sales and stock readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.numeric import is_finite


def normalize_product_code(col_name: str = "stock_code") -> Column:
    """Trim and uppercase the product code. Tabs and non-breaking spaces are not trimmed."""
    return F.upper(F.trim(col_name))


def has_product_code(col_name: str = "stock_code") -> Column:
    """Return whether the product code is non-empty after trimming."""
    return F.trim(col_name) != ""


def has_valid_price() -> Column:
    """Return whether the unit price is positive and finite. Written to allow Parquet predicate pushdown."""
    price = F.col("unit_price")
    return (price > 0) & (price < float("inf"))


def is_paid_sale() -> Column:
    """Return whether the line has a positive quantity and a valid price. Excludes returns and free items."""
    return (F.col("quantity") > 0) & has_valid_price()


def line_value() -> Column:
    """Compute quantity times unit price, which is negative for returns."""
    return F.col("quantity") * F.col("unit_price")


def classify_line() -> Column:
    """Return ``kept`` for a valid sale, otherwise the first matching rejection reason."""
    quantity = F.col("quantity")
    return (
        F.when(is_paid_sale() & has_product_code(), "kept")
        .when(is_paid_sale(), "no_product")
        .when(quantity > 0, "no_price")
        .when(quantity < 0, "returned")
        .otherwise("no_quantity")
    )


def is_valid_reading() -> Column:
    """Return whether a stock reading has a product code, an observation date and a finite balance."""
    return (
        F.col("observation_date").isNotNull()
        & is_finite("current_balance")
        & has_product_code()
    )


def reading_recency_key() -> Column:
    """Build a struct sort key whose maximum is the latest stock reading."""
    return F.struct("observation_date", "received_at", "reading_id", "current_balance")


def shipment_recency_key() -> Column:
    """Build a (timestamp, country) sort key whose maximum is the latest shipment; null if the country is null."""
    return F.when(F.col("country").isNotNull(), F.struct("invoice_date", "country"))

"""Schemas for the input tables and the KPI table."""

from collections.abc import Mapping

# Invoice line fields, in CSV column order.
LINE_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
}

# Fields needed to identify a valid sale and derive its product, date and revenue.
SALE_FIELDS = ("stock_code", "quantity", "unit_price", "invoice_date")

INPUT_TABLES = {
    "invoice_lines": {
        **LINE_FIELDS,
        "ingested_at": "timestamp_ntz",
        "source_file": "string",
    },
    "stock_counts": {
        "reading_id": "bigint",
        "stock_code": "string",
        "observation_date": "date",
        "current_balance": "double",
        "received_at": "timestamp_ntz",
    },
    "landing_uploads": {
        "upload_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "header_line": "string",
    },
    "landing_lines": {
        "line_id": "bigint",
        "upload_id": "bigint",
        "line_text": "string",
    },
    "deliveries": {
        "delivery_id": "bigint",
        "stock_code": "string",
        "ordered_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "amount": "double",
    },
    "run_log": {
        "run_id": "bigint",
        "job_name": "string",
        "run_status": "string",
        "logged_at": "timestamp_ntz",
    },
    "step_log": {
        "run_id": "bigint",
        "step_name": "string",
        "logged_at": "timestamp_ntz",
        "duration_s": "double",
        "exit_message": "string",
    },
}

KPI_KEY = ["stock_code", "observation_date"]
KPI_COLUMNS = [
    "stock_code",
    "country",
    "tier",
    "current_balance",
    "corrected_forecast",
    "oos_threshold",
    "is_oos",
    "reorder_qty",
    "balance_color",
    "wape",
    "observation_date",
]

# Serving table constraints: maximum length of each text column and decimal type of each amount.
TEXT_LENGTHS = {"stock_code": 20, "country": 50, "tier": 15, "balance_color": 10}
AMOUNT_TYPES = {
    "current_balance": "decimal(12,2)",
    "corrected_forecast": "decimal(12,2)",
    "oos_threshold": "decimal(12,2)",
    "reorder_qty": "decimal(12,2)",
    "wape": "decimal(5,2)",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

"""Test publishing to a JDBC table, using a database embedded in the test JVM."""

import pytest
from stockcast.session import preferring, create_literal_df
from stockcast.sources.jdbc import (
    OPTION_PREFIX,
    ServingTable,
    get_configured_table,
    in_process_table,
)
from tests.made_up import ANCHOR
from tests.support import column

KPI_SCHEMA = """stock_code string, country string, tier string, current_balance double, corrected_forecast double,
    oos_threshold double, is_oos boolean, reorder_qty long, balance_color string, wape double, observation_date date"""


def make_kpi_row(
    stock_code, balance=1.0, country="X", wape=None, observation_date=ANCHOR
):
    return (
        stock_code,
        country,
        None,
        balance,
        2.0,
        5.0,
        True,
        3,
        "RED",
        wape,
        observation_date,
    )


def kpis(spark, *rows):
    return create_literal_df(spark, rows, KPI_SCHEMA)


@pytest.fixture
def serving(spark):
    with in_process_table(spark) as table:
        yield table


def test_table_is_configured_from_session_options_and_repr_hides_password(spark):
    # The URL and credentials are dummy values.
    options = {
        "url": "jdbc:example://host/shop",
        "table": "sales.kpis",
        "user": "reader",
        "password": "made-up",
    }
    assert get_configured_table(spark) is None
    with preferring(
        spark, {OPTION_PREFIX + name: value for name, value in options.items()}
    ):
        table = get_configured_table(spark)
    assert (table.url, table.name) == (options["url"], "sales.kpis")
    assert table.properties == {"user": "reader", "password": "made-up"}
    assert "made-up" not in repr(table)


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain table name"):
        ServingTable(spark, "jdbc:example:", "kpis; DROP TABLE kpis")

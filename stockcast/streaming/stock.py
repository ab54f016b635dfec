"""Streaming jobs over the inventory feed, which contains duplicate and late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import DEFAULTS, Settings
from stockcast.operators.balance import newest_readings, filter_valid_readings
from stockcast.operators.inventory import COLOR_CHANGE_COLUMNS, detect_color_changes
from stockcast.operators.kpi import balance_color, flag_oos, reorder_qty
from stockcast.operators.planning import demand_on
from stockcast.session import cached
from stockcast.sources.incremental import EventLog, ReducedTable
from stockcast.streaming.live_table import LiveTable

BALANCE_COLUMNS = [
    "stock_code",
    "reading_id",
    "observation_date",
    "current_balance",
    "balance_color",
]
ALERT_COLUMNS = [
    "reading_id",
    "stock_code",
    "observation_date",
    "current_balance",
    "oos_threshold",
    "reorder_qty",
]


def live_balances(
    counts: DataFrame, folder: str, cfg: Settings = DEFAULTS
) -> LiveTable:
    """Maintain each product's latest reading and balance color. Older readings that arrive late are ignored."""

    def get_latest_balances(readings: DataFrame) -> DataFrame:
        return balance_color(newest_readings(readings), cfg)

    balances = ReducedTable(
        counts.sparkSession, f"{folder}/balances", get_latest_balances
    )
    return LiveTable(
        filter_valid_readings(counts),
        balances.accumulate,
        folder,
        balances,
        BALANCE_COLUMNS,
    )


def live_alerts(
    counts: DataFrame, folder: str, demand: DataFrame, cfg: Settings = DEFAULTS
) -> LiveTable:
    """Emit one alert per reading below its product's out-of-stock threshold for that weekday.

    ``demand`` is the stored output of ``planning.forecast_weekday_demand``. To use newer forecasts,
    restart the job with them.
    """
    event_log = EventLog(counts.sparkSession, f"{folder}/alerts", "observation_date")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        alerts = (
            readings.join(demand, "stock_code", "left")
            .withColumn("corrected_forecast", demand_on(F.col("observation_date")))
            .transform(flag_oos, cfg)
            .filter("is_oos")
            .transform(reorder_qty, cfg)
        )
        event_log.add_unseen(alerts.select(ALERT_COLUMNS), batch_id, key=["reading_id"])

    return LiveTable(
        filter_valid_readings(counts), process_batch, folder, event_log, ALERT_COLUMNS
    )


def live_color_changes(
    counts: DataFrame, folder: str, cfg: Settings = DEFAULTS
) -> LiveTable:
    """Emit an event whenever a product's balance color changes. Batches must be in arrival order.

    State is stored in a table of the latest reading per product. Per-key streaming state would cause skew
    by sending all readings for a high-volume product to a single task.
    """
    spark = counts.sparkSession
    event_log = EventLog(spark, f"{folder}/events", "observation_date")
    state = ReducedTable(spark, f"{folder}/status", newest_readings)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        # The state table is updated last, so any batch already merged into it has also written its events.
        if not state.has_merged(batch_id):
            with cached(readings):
                event_log.add_batch(
                    detect_color_changes(
                        readings, state.read() if state.exists() else None, cfg
                    ),
                    batch_id,
                )
                state.accumulate(readings, batch_id)

    return LiveTable(
        filter_valid_readings(counts),
        process_batch,
        folder,
        event_log,
        COLOR_CHANGE_COLUMNS,
    )

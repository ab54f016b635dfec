"""Build the report tables for dashboard charts and KPI cards from the warehouse layers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stockcast.operators import model_reports, sales_reports, stock_reports
from stockcast.plans.warehouse import Warehouse
from stockcast.session import run_concurrently
from stockcast.sources.scratch import tidying_up


def _get_report_builders(
    warehouse: Warehouse, lines: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    history = warehouse.history.read()
    forecasts = warehouse.forecast.read()
    accuracy = warehouse.accuracy.read()
    kpis = warehouse.kpis.read()
    stats = warehouse.stats.read()
    accuracy_with_stats = accuracy.join(stats, "stock_code")
    pareto, cutoff = stock_reports.pareto_and_cutoff(kpis)
    return {
        "data_shape": lambda: sales_reports.profile_lines(lines),
        "daily_revenue": lambda: sales_reports.daily_revenue(history),
        "tier_pareto": lambda: sales_reports.compute_tier_pareto(
            sales_reports.compute_revenue_with_tier(history, stats)
        ),
        "weekday_seasonality": lambda: sales_reports.compute_dow_seasonality(history),
        "trend_summary": lambda: model_reports.trend_summary(forecasts),
        "trend_histogram": lambda: model_reports.trend_histogram(forecasts),
        "wape_histogram": lambda: model_reports.wape_histogram(accuracy),
        "wape_summary": lambda: model_reports.wape_summary(accuracy),
        "wape_by_tier": lambda: model_reports.wape_by_tier(accuracy_with_stats),
        "worst_forecasts": lambda: model_reports.worst_forecasts(accuracy_with_stats),
        "oos_by_country": lambda: stock_reports.oos_by_country(kpis),
        "color_breakdown": lambda: stock_reports.color_breakdown(kpis),
        "reorder_pareto": lambda: pareto,
        "reorder_pareto_cutoff": lambda: cutoff,
    }


def write_reports(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Overwrite each report table under ``reports/`` and return the row counts. Source tables are not modified."""

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> int:
        with tidying_up(warehouse.spark):
            return warehouse.table(f"reports/{name}").overwrite(build_report())

    with tidying_up(warehouse.spark):
        builders = _get_report_builders(warehouse, lines)
        return dict(
            zip(
                builders,
                run_concurrently(
                    warehouse.spark,
                    [partial(write_report, *item) for item in builders.items()],
                ),
            )
        )

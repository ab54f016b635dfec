"""Run the out-of-stock jobs from a shell or a scheduler.

Cluster settings and the serving database connection are read from the Spark configuration, which
keeps passwords off the command line.
"""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from stockcast.config import DEFAULTS, Settings
from stockcast.operators.audits import check_refresh_health
from stockcast.plans import maintenance
from stockcast.plans.increments import backfill_kpis
from stockcast.plans.refresh import (
    build_derived,
    publish_kpis,
    refresh_all,
    stored_headlines,
)
from stockcast.plans.reporting import write_reports
from stockcast.plans.warehouse import Warehouse
from stockcast.queries import get_builtin_queries
from stockcast.sources.inputs import read_parquet_as, stream_input
from stockcast.sources.jdbc import URL_OPTION, get_configured_table
from stockcast.sources.sales_csv import scan_sales_csv, split_by_date
from stockcast.sources.tables import count_table_rows
from stockcast.streaming import combined, monitoring, runner, sales, stock
from stockcast.streaming.ingest import ingest_incremental

RESET_FUNCTIONS = {
    "raw": maintenance.reset_raw,
    "derived": maintenance.reset_derived,
    "all": maintenance.reset_all,
}
# Maps each streaming job name to its function and source tables.
STREAMING_JOBS = {
    "history": (sales.live_history, "invoice_lines"),
    "recent-sales": (sales.live_recent_sales, "invoice_lines"),
    "distinct-lines": (sales.live_distinct_lines, "invoice_lines"),
    "balances": (stock.live_balances, "stock_counts"),
    "color-changes": (stock.live_color_changes, "stock_counts"),
    "kpis": (combined.live_kpis, "invoice_lines", "stock_counts"),
    "sales-at-zero-stock": (
        combined.live_sales_at_zero_stock,
        "invoice_lines",
        "stock_counts",
    ),
    "failure-rates": (monitoring.live_failure_rates, "run_log"),
}

ARGUMENTS = {
    "root": {"help": "folder that holds the tables"},
    "--format": {
        "default": "parquet",
        "help": "file format of the tables, such as orc (default: parquet)",
    },
    "--catalog": {
        "action": "store_true",
        "help": "also keep the tables in Spark's catalog, such as gold.oos_kpis",
    },
    "--landing": {
        "help": "folder into which CSV files are dropped (default: ROOT/landing)"
    },
    "--counts": {
        "help": "stock counts as Parquet; without them, balances are imputed from recent sales"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day to forecast (default: the last day with a sale)",
    },
    "--settings": {
        "type": Settings.from_toml,
        "default": DEFAULTS,
        "help": "TOML file of business settings",
    },
    "--incremental": {
        "action": "store_true",
        "help": "read only the raw lines that are new; same result",
    },
    "--extra-columns": {
        "nargs": "+",
        "default": (),
        "help": "names for the text fields after the eighth",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "let quoted values span lines; only for trusted files",
    },
    "counts": {"help": "stock counts as Parquet"},
    "run_dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "days to store a snapshot for",
    },
    "layer": {"choices": RESET_FUNCTIONS},
    "source": {"help": "CSV file or folder of invoice lines"},
    "target": {"help": "new folder for the daily folders"},
    "--time-format": {"help": "how the export writes times, such as 'M/d/yyyy H:mm'"},
    "job": {"choices": STREAMING_JOBS},
    "folder": {"help": "folder for the job's tables and checkpoint"},
    "--every": {
        "help": "keep running at an interval such as '1 minute' (default: stop once caught up)"
    },
    "name": {
        "choices": sorted(get_builtin_queries()),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "data_dir": {"help": "folder of input tables, each named <table>.parquet"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its first rows)"
    },
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.root, getattr(args, "landing", None), args.format, args.catalog
    )


def _read_stock_counts(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return read_parquet_as(spark, args.counts, "stock_counts") if args.counts else None


def _print_row_counts(
    row_counts: Mapping[str, int | None], if_none: str = "absent"
) -> None:
    for name, n_rows in row_counts.items():
        print(name, if_none if n_rows is None else f"rows={n_rows}")


def _print_headline_metrics(metrics: Row) -> None:
    print("headlines", *(f"{name}={value}" for name, value in metrics.asDict().items()))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files, rebuild and validate every layer, and publish if a serving database is configured."""
    warehouse = _create_warehouse(spark, args)
    stock_counts = _read_stock_counts(spark, args)
    serving_table = get_configured_table(spark)
    result = refresh_all(
        warehouse,
        stock_counts,
        args.settings,
        args.as_of,
        serving_table,
        args.incremental,
    )
    _print_row_counts(result.row_counts, if_none="skipped")
    _print_headline_metrics(result.headlines)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new landing files into the raw table."""
    warehouse = _create_warehouse(spark, args)
    options = {"multiLine": str(args.multi_line).lower()}
    ingest_incremental(
        warehouse.landing,
        warehouse.raw,
        warehouse.checkpoint,
        args.extra_columns,
        options,
    )
    _print_row_counts(count_table_rows([warehouse.raw]))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the derived tables from the raw table without ingesting new files."""
    warehouse = _create_warehouse(spark, args)
    _print_row_counts(
        build_derived(
            warehouse,
            warehouse.raw.read(),
            _read_stock_counts(spark, args),
            args.settings,
            args.as_of,
        )
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the serving database from the stored KPI table."""
    serving_table = get_configured_table(spark)
    if serving_table is None:
        raise SystemExit(f"set {URL_OPTION} to the database's JDBC URL")
    _print_row_counts(publish_kpis(_create_warehouse(spark, args), serving_table))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all reports from the stored layers."""
    warehouse = _create_warehouse(spark, args)
    _print_row_counts(write_reports(warehouse, warehouse.raw.read()))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill point-in-time KPI snapshots for past dates."""
    warehouse = _create_warehouse(spark, args)
    backfill_kpis(
        warehouse.kpi_snapshots,
        warehouse.raw.read(),
        _read_stock_counts(spark, args),
        args.run_dates,
        args.settings,
    )
    _print_row_counts(count_table_rows([warehouse.kpi_snapshots]))


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show row counts for the raw and derived tables."""
    warehouse = _create_warehouse(spark, args)
    _print_row_counts(count_table_rows([warehouse.raw, *warehouse.derived]))


def headlines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the tier distribution, backtest metrics and out-of-stock totals from the stored layers."""
    _print_headline_metrics(stored_headlines(_create_warehouse(spark, args)).first())


def health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that the stored tier distribution, trends and out-of-stock rate are within expected ranges."""
    warehouse = _create_warehouse(spark, args)
    check_refresh_health(warehouse.forecast.read(), warehouse.kpis.read()).show()


def reset_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths that must be deleted together to reset a layer (dry run only)."""
    print(*RESET_FUNCTIONS[args.layer](_create_warehouse(spark, args)).paths, sep="\n")


def split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a bulk CSV export into daily folders, ready for the landing folder."""
    options = {"timestampNTZFormat": args.time_format} if args.time_format else {}
    print(
        f"days={split_by_date(scan_sales_csv(spark, args.source, options=options), args.target)}"
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as new input files arrive."""
    build_job, *source_tables = STREAMING_JOBS[args.job]
    job = build_job(
        *(stream_input(spark, args.data_dir, table) for table in source_tables),
        args.folder,
    )
    runner.await_termination(job.start(args.every))
    _print_row_counts(count_table_rows([job.table]))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = get_builtin_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


WAREHOUSE_ARGS = ("root", "--format", "--catalog")
COMMANDS = {
    refresh: (
        *WAREHOUSE_ARGS,
        "--landing",
        "--counts",
        "--as-of",
        "--settings",
        "--incremental",
    ),
    ingest: (*WAREHOUSE_ARGS, "--landing", "--extra-columns", "--multi-line"),
    rebuild: (*WAREHOUSE_ARGS, "--counts", "--as-of", "--settings"),
    publish: WAREHOUSE_ARGS,
    report: WAREHOUSE_ARGS,
    backfill: (*WAREHOUSE_ARGS, "counts", "run_dates", "--settings"),
    status: WAREHOUSE_ARGS,
    headlines: WAREHOUSE_ARGS,
    health: WAREHOUSE_ARGS,
    reset_paths: (*WAREHOUSE_ARGS, "layer", "--landing"),
    split: ("source", "target", "--time-format"),
    stream: ("job", "data_dir", "folder", "--every"),
    query: ("name", "data_dir", "--output"),
}


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job failures propagate so that the scheduler sees a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in get_builtin_queries().items():
            print(f"{name:30}{_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockcast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"stockcast {args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    args.run(spark, args)

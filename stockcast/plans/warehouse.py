"""Storage layout for the daily job's files and tables."""

from pyspark.sql import SparkSession

from stockcast.sources.scratch import create_scratch_dir
from stockcast.sources.tables import Table


class Warehouse:
    """Medallion layers under one root path: raw lines in bronze, models in silver, and results in gold.

    If ``named`` is set, each table is also registered in the Spark catalog as ``layer.table``, e.g. ``gold.oos_kpis``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        table_format: str = "parquet",
        named: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.format = table_format
        self.named = named
        self.landing = landing or f"{root}/landing"
        self.checkpoint = f"{root}/checkpoints/ingest"
        # Running aggregates of the raw table, maintained only by incremental refreshes.
        self.summaries = f"{root}/bronze/summaries"

        self.raw = self.table("bronze/invoice_lines", "tbl_dt")
        self.history = self.table("silver/daily_history")
        self.stats = self.table("silver/product_stats")
        self.forecast = self.table("silver/weekday_forecast")
        self.accuracy = self.table("silver/forecast_accuracy")
        self.balance = self.table("silver/balance_snapshot")
        self.kpis = self.table("gold/oos_kpis")
        self.held_back = self.table("gold/serving_violations")
        self.kpi_snapshots = self.table("gold/kpi_snapshots", "observation_date")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(self, name: str, *partition_by: str) -> Table:
        """Return the table for ``name``, given as ``layer/table`` relative to the warehouse root."""
        catalog_name = name.replace("/", ".") if self.named else None
        return Table(
            self.spark, f"{self.root}/{name}", partition_by, self.format, catalog_name
        )

    @property
    def derived(self) -> list[Table]:
        """The tables recomputed by every refresh, in build order."""
        return [
            self.history,
            self.stats,
            self.forecast,
            self.accuracy,
            self.balance,
            self.kpis,
        ]

    def register_views(self) -> None:
        """Register each existing raw and derived table as a temporary view with the same name."""
        for table in (self.raw, *self.derived):
            if table.exists():
                table.read().createOrReplaceTempView(table.name)

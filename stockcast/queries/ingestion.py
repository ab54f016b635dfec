"""Ingestion scenarios replayed from the upload archive: bulk load, incremental file drops, outage and reset."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.dates import to_date_array, to_timestamp_column
from stockcast.operators.uploads import earliest_uploads, latest_uploads
from stockcast.plans.maintenance import CONFIRMATION, reset_raw
from stockcast.plans.warehouse import Warehouse
from stockcast.queries.common import invoice_lines, load_upload_archive
from stockcast.schemas import LINE_FIELDS
from stockcast.session import tune_for_small_files, create_literal_df
from stockcast.sources import sales_csv
from stockcast.sources.landing import count_landed_files, with_upload_names
from stockcast.sources.scratch import create_scratch_dir
from stockcast.streaming.ingest import ingest_incremental, start_ingest
from stockcast.streaming.runner import stop_mid_batch

# Header suffix of files that include the ninth column.
CHANNEL_HEADER = ",SalesChannel"
N_FILE_DROPS = 3
BATCHES_AROUND_OUTAGE = 3
MAX_OUTAGE_ATTEMPTS = 10


def _ingest(warehouse: Warehouse, extra_columns: Sequence[str] = ()) -> None:
    ingest_incremental(
        warehouse.landing, warehouse.raw, warehouse.checkpoint, extra_columns
    )


def _aggregate_line_totals(raw: DataFrame, *by: str) -> DataFrame:
    return raw.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.sum("quantity").alias("total_quantity")
    )


def export_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoice lines to one CSV directory per day and read them back."""
    export_dir = f"{create_scratch_dir(spark, 'export')}/days"
    sales_csv.split_by_date(invoice_lines(spark, data_dir), export_dir)
    return sales_csv.read_daily_folders(spark, export_dir)


def scan_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read a landing directory containing each file's latest upload, without writing a table."""
    archive = load_upload_archive(spark, data_dir)
    landing = create_scratch_dir(spark, "landing")
    archive.land(latest_uploads(archive.uploads), landing)
    return sales_csv.scan_sales_csv(spark, landing).select(*LINE_FIELDS)


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each file's first upload, stream the files into the raw table, and return that table."""
    archive = load_upload_archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    archive.land(earliest_uploads(archive.uploads), warehouse.landing)
    _ingest(warehouse)
    # Every file is already recorded in the checkpoint, so the second run is a no-op.
    _ingest(warehouse)
    return with_upload_names(warehouse.raw.read()).select(
        *LINE_FIELDS, "tbl_dt", "source_file"
    )


def _assign_drop_numbers(uploads: DataFrame) -> DataFrame:
    """Add ``drop_no``: the latest landing dates each get their own file drop, and all earlier dates form drop 1."""
    landing_date = F.to_date("landed_at")
    latest_dates = (
        uploads.select(landing_date.alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .limit(N_FILE_DROPS - 1)
        .collect()
    )
    recency_rank = F.array_position(
        to_date_array(row.day for row in latest_dates), landing_date
    )
    return uploads.withColumn(
        "drop_no",
        F.when(recency_rank > 0, N_FILE_DROPS + 1 - recency_rank).otherwise(1),
    )


def ingest_in_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest after each of three file drops and once more with no new files, and return per-run metrics."""
    archive = load_upload_archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    uploads = _assign_drop_numbers(archive.uploads)
    first_uploads = earliest_uploads(archive.uploads)
    uploads_per_drop = dict(uploads.groupBy("drop_no").count().collect())

    run_metrics = []
    n_files = 0
    n_rows = 0
    last_ingested_at = None
    for run_no in range(1, N_FILE_DROPS + 2):
        if run_no in uploads_per_drop:
            current_drop = uploads.filter(F.col("drop_no") == run_no)
            new_uploads = first_uploads.join(current_drop, "upload_id", "left_semi")
            reuploads = latest_uploads(current_drop).join(
                new_uploads, "file_name", "left_anti"
            )
            archive.land(new_uploads.unionByName(reuploads), warehouse.landing)
        _ingest(warehouse)

        is_appended = (
            F.lit(True)
            if last_ingested_at is None
            else F.col("ingested_at") > to_timestamp_column(last_ingested_at)
        )
        table_rows, oldest_day, last_ingested_at = (
            warehouse.raw.read()
            .agg(
                F.count("*"),
                F.min(F.when(is_appended, F.col("tbl_dt"))),
                F.max("ingested_at"),
            )
            .first()
        )
        n_new_files = count_landed_files(spark, warehouse.landing) - n_files
        n_ignored_uploads = uploads_per_drop.get(run_no, 0) - n_new_files
        run_metrics.append(
            (
                run_no,
                n_new_files,
                n_ignored_uploads,
                table_rows - n_rows,
                table_rows,
                oldest_day,
            )
        )
        n_files = n_files + n_new_files
        n_rows = table_rows
    schema = "run_no int, new_files long, ignored_uploads long, rows_added long, table_rows long, oldest_day date"
    return create_literal_df(spark, run_metrics, schema)


def _simulate_interrupted_load(
    spark: SparkSession, landing: str, options: dict[str, str], after_batches: int
) -> Warehouse:
    """Return a warehouse whose ingestion was stopped mid-batch, retrying if a small load finishes before the stop."""
    for _ in range(MAX_OUTAGE_ATTEMPTS):
        warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"), landing)
        start_query = partial(
            start_ingest, landing, warehouse.raw, warehouse.checkpoint, options=options
        )
        with tune_for_small_files(spark):
            if stop_mid_batch(spark, start_query, warehouse.checkpoint, after_batches):
                return warehouse
    raise RuntimeError(
        "the ingestion always finished before a batch could be broken off"
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion mid-batch, resume from the checkpoint, and return raw table totals by file and date."""
    archive = load_upload_archive(spark, data_dir)
    landing = create_scratch_dir(spark, "landing")
    archive.land(earliest_uploads(archive.uploads), landing)
    n_files = count_landed_files(spark, landing)
    read_options = {
        "maxFilesPerTrigger": str(max(1, math.ceil(n_files / BATCHES_AROUND_OUTAGE)))
    }
    if n_files:
        warehouse = _simulate_interrupted_load(
            spark, landing, read_options, after_batches=min(1, n_files - 1)
        )
    else:
        warehouse = Warehouse.scratch(spark)
    ingest_incremental(
        landing, warehouse.raw, warehouse.checkpoint, options=read_options
    )
    return _aggregate_line_totals(
        with_upload_names(warehouse.raw.read()), "source_file", "tbl_dt"
    )


def ingest_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the eight-column files, then those with a sales channel column, and return totals by date and channel."""
    archive = load_upload_archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    first_uploads = earliest_uploads(archive.uploads)
    has_channel = F.col("header_line").endswith(CHANNEL_HEADER)
    archive.land(first_uploads.filter(~has_channel), warehouse.landing)
    _ingest(warehouse)
    archive.land(first_uploads.filter(has_channel), warehouse.landing)
    _ingest(warehouse, extra_columns=["sales_channel"])
    return _aggregate_line_totals(warehouse.raw.read(), "tbl_dt", "sales_channel")


def reset_and_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, reset the raw layer and ingest the corrected files, recording metrics after each phase."""
    archive = load_upload_archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    phase_metrics = []

    def record_metrics(phase: str) -> None:
        totals = (
            _aggregate_line_totals(warehouse.raw.read()).first()
            if warehouse.raw.exists()
            else (None, None)
        )
        phase_metrics.append(
            (phase, count_landed_files(spark, warehouse.landing), *totals)
        )

    archive.land(earliest_uploads(archive.uploads), warehouse.landing)
    _ingest(warehouse)
    record_metrics("loaded")
    reset_raw(warehouse)
    record_metrics("dry_run")
    reset_raw(warehouse, CONFIRMATION)
    record_metrics("reset")
    archive.land(latest_uploads(archive.uploads), warehouse.landing)
    _ingest(warehouse)
    record_metrics("reloaded")
    return create_literal_df(
        spark,
        phase_metrics,
        "phase string, landing_files long, table_rows long, total_quantity long",
    )

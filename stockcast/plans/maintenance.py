"""Reset warehouse layers. Every reset is a dry run unless it is confirmed with YES.

A confirmed reset only deletes from a warehouse created by the current run (``Warehouse.scratch``). For any
other it raises ``PermissionError`` and deletes nothing; use a dry run to list the paths for manual cleanup.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from stockcast.plans.warehouse import Warehouse
from stockcast.sources.files import FileSystem
from stockcast.sources.scratch import delete_scratch
from stockcast.sources.tables import Table, count_table_rows

log = logging.getLogger(__name__)

CONFIRMATION = "YES"


@dataclass(frozen=True)
class ResetSummary:
    """The paths targeted by a reset and each table's prior row count (None if the table did not exist)."""

    paths: list[str]
    row_counts: dict[str, int | None]
    executed: bool


def _reset(
    warehouse: Warehouse,
    tables: Sequence[Table],
    extra_paths: Sequence[str],
    confirm: str,
) -> ResetSummary:
    summary = ResetSummary(
        paths=[*extra_paths, *(table.path for table in tables)],
        row_counts=count_table_rows(tables),
        executed=confirm.strip().upper() == CONFIRMATION,
    )
    if summary.executed:
        delete_scratch(warehouse.spark, *summary.paths)
        remaining = [table.name for table in tables if table.exists()]
        if remaining:
            raise OSError(f"still present after the reset: {', '.join(remaining)}")
    log.info(
        "%s paths=%d tables=%s",
        "reset" if summary.executed else "dry run",
        len(summary.paths),
        summary.row_counts,
    )
    return summary


def _ingestion_paths(warehouse: Warehouse) -> list[str]:
    landing_entries = FileSystem(warehouse.spark, warehouse.landing).children(
        warehouse.landing
    )
    return [
        *(f"{warehouse.landing}/{name}" for name in landing_entries),
        warehouse.checkpoint,
        warehouse.summaries,
    ]


def reset_raw(warehouse: Warehouse, confirm: str = "NO") -> ResetSummary:
    """Delete the landing files, checkpoint, raw table and its summaries, which must be reset together."""
    return _reset(warehouse, [warehouse.raw], _ingestion_paths(warehouse), confirm)


def reset_derived(warehouse: Warehouse, confirm: str = "NO") -> ResetSummary:
    """Delete the derived tables, keeping everything needed to rebuild them."""
    return _reset(warehouse, warehouse.derived, [], confirm)


def reset_all(warehouse: Warehouse, confirm: str = "NO") -> ResetSummary:
    """Delete everything covered by ``reset_raw`` and ``reset_derived``, keeping the landing directory itself."""
    return _reset(
        warehouse,
        [warehouse.raw, *warehouse.derived],
        _ingestion_paths(warehouse),
        confirm,
    )

"""Jobs that load timetable files and build the stop audit and history tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from timepoint import tables
from timepoint.keys import EDITION_KEY
from timepoint.operators.sections import scheduled_sections
from timepoint.operators.stops import audit_stops, stop_history
from timepoint.session import run_concurrently
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.timetable_files import (
    STOP_FILES,
    STOP_TIME_FILES,
    TRIP_FILES,
    GtfsFileSpec,
    read_records,
    rejected_files,
)
from timepoint.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_timetables(
    files: DataFrame, warehouse: Warehouse, agencies: Sequence[str] | None = None
) -> None:
    """Rebuild the stop-time, stop and scheduled-section tables, and report the rejected files."""

    def load_stop_times() -> None:
        _rebuild_table(files, STOP_TIME_FILES, warehouse, agencies)
        sections = scheduled_sections(warehouse[tables.STOP_TIMES].read())
        warehouse[tables.SCHEDULED_SECTIONS].replace(sections, clustered=True)

    run_concurrently(
        warehouse.spark,
        load_stop_times,
        lambda: _rebuild_table(files, STOP_FILES, warehouse, agencies),
        lambda: report_rejected_files(
            files, [STOP_TIME_FILES, STOP_FILES], warehouse, agencies
        ),
    )


def load_trips(
    files: DataFrame, warehouse: Warehouse, agencies: Sequence[str] | None = None
) -> None:
    """Rebuild the trips table, which the route and vehicle-block analyses depend on."""
    report_rejected_files(
        files, [TRIP_FILES], warehouse, agencies, tables.REJECTED_TRIP_FILES
    )
    _rebuild_table(files, TRIP_FILES, warehouse, agencies)


def merge_timetables(
    files: DataFrame, warehouse: Warehouse, agencies: Sequence[str] | None = None
) -> None:
    """Insert or overwrite each edition that has rows in ``files``, without rewriting other editions.

    A rejected or header-only file never deletes data. The stop, trip and scheduled-section tables
    are kept in sync if they exist in the warehouse.
    """
    related_specs = [
        spec for spec in (STOP_FILES, TRIP_FILES) if warehouse[spec.table].exists()
    ]
    report_rejected_files(files, [STOP_TIME_FILES, *related_specs], warehouse, agencies)
    stop_times = read_records(files, STOP_TIME_FILES, agencies)
    warehouse[tables.STOP_TIMES].replace_partitions(stop_times, clustered=True)

    updates_by_table = {
        spec.table: read_records(files, spec, agencies) for spec in related_specs
    }
    if warehouse[tables.SCHEDULED_SECTIONS].exists():
        updates_by_table[tables.SCHEDULED_SECTIONS] = scheduled_sections(stop_times)
    for table, updates in updates_by_table.items():
        with ScratchDir(warehouse.spark) as scratch:
            staged = scratch.hold(updates)
            warehouse[table].replace_groups(
                staged, staged.select(*EDITION_KEY).distinct()
            )


def report_rejected_files(
    files: DataFrame,
    specs: Sequence[GtfsFileSpec],
    warehouse: Warehouse,
    agencies: Sequence[str] | None = None,
    table: tables.Table = tables.REJECTED_FILES,
) -> None:
    """Record each rejected file and its rejection reason in ``table``, and log a warning if there are any."""
    report_table = warehouse[table]
    report_table.replace(rejected_files(files, specs, agencies))
    if count := report_table.read().count():
        logger.warning(
            "%d timetable files were rejected; see %s",
            count,
            table.home_in(warehouse.root),
        )


def write_stop_audit(stops: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the rows of stops with inconsistent definitions to the audit table."""
    audit_table = warehouse[tables.STOP_AUDIT]
    audit_table.replace(audit_stops(stops))
    return audit_table.read()


def write_stop_history(stops: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each stop's attributes and their validity periods to the history table."""
    history_table = warehouse[tables.STOP_HISTORY]
    history_table.replace(stop_history(stops))
    return history_table.read()


def _rebuild_table(
    files: DataFrame,
    spec: GtfsFileSpec,
    warehouse: Warehouse,
    agencies: Sequence[str] | None,
) -> None:
    warehouse[spec.table].replace(read_records(files, spec, agencies), clustered=True)

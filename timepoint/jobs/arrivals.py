"""Jobs that load realtime archives and snapshots into the arrivals table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE
from timepoint.keys import AGENCY_DAY_KEY, VISIT_KEY
from timepoint.operators.realtime import actual_arrivals, rejected_records
from timepoint.session import run_concurrently
from timepoint.sources.archives import filter_daily_archives
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.snapshots import read_archived_snapshots, read_snapshots
from timepoint.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_MODES = ("all", "append")


def validate_load_mode(mode: str, agencies: Sequence[str] | None) -> None:
    """Reject an unknown mode, or an agency-filtered append, which would leave its days permanently incomplete."""
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}")
    if mode == "append" and agencies is not None:
        raise ValueError(
            "an append must take all agencies; use reload_archive_days to load only some"
        )


def load_arrivals(
    archives: DataFrame,
    warehouse: Warehouse,
    mode: str,
    zone: str = DEFAULT_ZONE,
    agencies: Sequence[str] | None = None,
) -> None:
    """Rebuild the arrivals table (mode ``all``) or incrementally load new days (mode ``append``).

    A day counts as loaded once any agency has a row for it, so all its agencies are written in a
    single commit. Corrupt archives and invalid records go to the quarantine table.
    """
    validate_load_mode(mode, agencies)
    arrivals_table = warehouse[tables.ARRIVALS]
    if mode == "append":
        loaded_dates = list(map(date.fromisoformat, arrivals_table.partitions()))
        archives = filter_daily_archives(archives).filter(
            ~col("archive_date").isin(loaded_dates)
        )
    with ScratchDir(warehouse.spark) as scratch:
        snapshots = read_archived_snapshots(archives, scratch, agencies)
        write_quarantine = partial(
            quarantine, snapshots, warehouse, tables.ARCHIVE_QUARANTINE
        )
        if mode == "all":
            run_concurrently(
                warehouse.spark,
                write_quarantine,
                lambda: arrivals_table.replace(actual_arrivals(snapshots, zone)),
            )
        else:
            # Write the quarantine table first, because a retry skips days that are already loaded.
            write_quarantine()
            arrivals_table.replace_partitions(actual_arrivals(snapshots, zone))


def reload_archive_days(
    archives: DataFrame,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    agencies: Sequence[str] | None = None,
) -> None:
    """Overwrite each agency-day for which the archives yield arrivals, leaving all others unchanged."""
    with ScratchDir(warehouse.spark) as scratch:
        snapshots = read_archived_snapshots(archives, scratch, agencies)
        incoming, _ = run_concurrently(
            warehouse.spark,
            lambda: scratch.hold(actual_arrivals(snapshots, zone)),
            lambda: quarantine(
                snapshots, warehouse, tables.ARCHIVE_QUARANTINE, agencies
            ),
        )
        warehouse[tables.ARRIVALS].replace_groups(
            incoming, incoming.select(*AGENCY_DAY_KEY).distinct()
        )


def upsert_arrivals(
    files: DataFrame, warehouse: Warehouse, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Upsert arrivals from standalone snapshot files. Incoming times always overwrite existing ones.

    Returns the rows that were ``inserted`` or ``updated``. Only their date partitions are rewritten.
    """
    arrivals_table = warehouse[tables.ARRIVALS]
    changes_table = warehouse[tables.ARRIVAL_CHANGES]
    with ScratchDir(warehouse.spark) as scratch:
        snapshots = scratch.hold(read_snapshots(files))
        existing_arrivals = (
            arrivals_table.read(arrivals_table.partitions_of(snapshots))
            .distinct()
            .withColumnRenamed("actual_arrival_time", "stored_time")
        )
        changes_table.replace(
            actual_arrivals(snapshots, zone)
            .join(existing_arrivals, VISIT_KEY, "left")
            .filter("NOT actual_arrival_time <=> stored_time")
            .withColumn(
                "outcome", expr("IF(stored_time IS NULL, 'inserted', 'updated')")
            )
        )
    changes = changes_table.read()
    arrivals_table.replace_groups(
        changes, changes.select(*VISIT_KEY), changes_table.partitions()
    )
    return changes


def quarantine(
    snapshots: DataFrame,
    warehouse: Warehouse,
    table: tables.Table,
    agencies: Sequence[str] | None = None,
) -> None:
    """Write the snapshots' rejected records to ``table``, replacing earlier ones for the same days and ``agencies``."""
    quarantine_table = warehouse[table]
    rejected = rejected_records(snapshots)
    if quarantine_table.exists():
        partitions = quarantine_table.partitions_of(snapshots)
        if agencies is not None:
            rejected = rejected.unionByName(
                quarantine_table.read(partitions).filter(
                    ~col("agency").isin(list(agencies))
                )
            )
        quarantine_table.replace_partitions(rejected, partitions)
    else:
        partitions = None
        quarantine_table.replace(rejected)
    for reason, count in sorted(
        quarantine_table.read(partitions).groupBy("reason").count().collect()
    ):
        logger.warning(
            "%s: %d records; see %s", reason, count, table.home_in(warehouse.root)
        )

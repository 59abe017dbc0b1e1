"""Log the snapshots a stream has received and track which versions are current.

A *source* is a delivered file: an archive or a standalone snapshot. When a source is redelivered at the same
path, the new version fully supersedes the old one, even if it is corrupt or empty. Redelivery never rewrites
the log. Instead, a compact delivery log records which batch contains each source's latest version and which
feeds the earlier versions contributed to.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, xxhash64

from timepoint import tables
from timepoint.functions import paths
from timepoint.operators.ordering import first_per_group
from timepoint.operators.realtime import (
    FEED_DAY,
    readable_snapshots_by_feed,
    rejected_records,
)
from timepoint.operators.unions import union_all
from timepoint.sources.archives import limit_arrow_batch_size, resolve_staged_members
from timepoint.sources.file_store import repartition_listing
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.snapshots import (
    SNAPSHOT_SCHEMA,
    STAGED_SNAPSHOT_SCHEMA,
    read_snapshots,
    stage_archived_snapshots,
)
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming.batches import BatchLog
from timepoint.tables import DATE, STRING, struct_of

# Maximum number of agencies to list for a batch's read filter. Above this, data skipping has little benefit.
MAX_LISTED_AGENCIES = 256

_DELIVERY_SCHEMA = struct_of(
    archive_date=DATE, source=STRING, agency=STRING, folder=STRING
)


class SourceSpec(NamedTuple):
    """Functions to extract a source's date from its path and to read sources as (possibly staged) snapshots."""

    day_of: Callable[[str], Column]
    read: Callable[[DataFrame], DataFrame]


DAILY_ARCHIVES = SourceSpec(paths.archive_day, stage_archived_snapshots)
LOOSE_SNAPSHOTS = SourceSpec(paths.snapshot_day, read_snapshots)


class SnapshotLog:
    """Snapshot log for the stream that writes to ``table``."""

    def __init__(self, warehouse: Warehouse, table: tables.Table):
        self._snapshots = BatchLog(warehouse, table, "snapshots", SNAPSHOT_SCHEMA)
        self._as_staged = BatchLog(
            warehouse, table, "snapshots", STAGED_SNAPSHOT_SCHEMA
        )
        self._deliveries = BatchLog(warehouse, table, "deliveries", _DELIVERY_SCHEMA)
        self._quarantine = BatchLog(
            warehouse, table, "quarantine", tables.SNAPSHOT_QUARANTINE.schema
        )

    def add(self, files: DataFrame, source_spec: SourceSpec, batch_id: int) -> None:
        """Parse and log a batch's sources, keeping only the most recently received version of each."""
        latest_first = [desc("received_at"), xxhash64(*files.columns)]
        latest_files = first_per_group(
            repartition_listing(files), ["file_path"], latest_first
        )
        with limit_arrow_batch_size(files.sparkSession):
            self._snapshots.write(source_spec.read(latest_files), batch_id)
        if source_spec is DAILY_ARCHIVES:
            self._settle(batch_id)
        snapshots = self.landed(batch_id).withColumn("source", _source_path())
        feeds = readable_snapshots_by_feed(snapshots).select(*_DELIVERY_SCHEMA.names)
        # A standalone snapshot has exactly one row in the log, whereas an archive has zero or more.
        if source_spec is LOOSE_SNAPSHOTS:
            deliveries = union_all(
                [
                    feeds,
                    snapshots.filter("readable IS NOT TRUE").select(
                        "archive_date", "source"
                    ),
                ]
            )
        else:
            source_files = files.select(
                source_spec.day_of("file_path").alias("archive_date"),
                col("file_path").alias("source"),
            )
            deliveries = union_all([feeds, source_files.dropna()]).distinct()
        self._deliveries.write(deliveries, batch_id)

    def days_of(self, batch_id: int) -> list[str]:
        """Return the days covered by a batch's sources."""
        return self._deliveries.days_of(batch_id)

    def landed(self, batch_id: int) -> DataFrame:
        """Return the snapshots logged for a batch."""
        return self._snapshots.read_batch(batch_id)

    def feeds_retracted_by(self, batch_id: int) -> DataFrame:
        """Return the feed-day keys with snapshots superseded by sources redelivered in this batch."""
        prior_deliveries = self._deliveries.read(self.days_of(batch_id)).filter(
            f"batch_id < {batch_id} AND folder IS NOT NULL"
        )
        return prior_deliveries.join(
            self._deliveries.read_batch(batch_id), "source", "left_semi"
        ).select(*FEED_DAY)

    def agencies_of(self, batch_id: int) -> list[str] | None:
        """Return the agencies with snapshots added or retracted by a batch, or ``None`` if there are too many."""
        affected_agencies = set()
        for read_feeds in (self._deliveries.read_batch, self.feeds_retracted_by):
            agencies = read_feeds(batch_id).select("agency").dropna().distinct()
            affected_agencies.update(
                agency for (agency,) in agencies.take(MAX_LISTED_AGENCIES + 1)
            )
            if len(affected_agencies) > MAX_LISTED_AGENCIES:
                return None
        return sorted(affected_agencies)

    def before(self, batch_id: int, feeds: DataFrame, days: Collection) -> DataFrame:
        """Return readable snapshots from earlier batches for the given feeds and days, excluding superseded ones."""
        prior_snapshots = readable_snapshots_by_feed(
            self._snapshots.read(days).filter(f"batch_id < {batch_id}")
        )
        return self._of_latest_versions(
            prior_snapshots.join(feeds, FEED_DAY, "left_semi"), days
        )

    def report_faults(self, batch_id: int) -> list[str]:
        """Quarantine a batch's rejected records and return the affected days."""
        self._quarantine.write(
            rejected_records(self.landed(batch_id)).hint("rebalance", "archive_date"),
            batch_id,
        )
        return self._quarantine.days_of(batch_id)

    def faults(self, days: Collection | None = None) -> DataFrame:
        """Return quarantined records and their rejection reasons, for the latest version of each source only."""
        return self._of_latest_versions(self._quarantine.read(days), days)

    def _settle(self, batch_id: int) -> None:
        """Rewrite a batch only if archive members, which are logged during extraction, were later invalidated."""
        staged = self._as_staged.read_batch(batch_id)
        if staged.filter("size(void) > 0").count():
            with ScratchDir(staged.sparkSession) as scratch:
                self._snapshots.write(
                    scratch.hold(
                        resolve_staged_members(staged).select(*SNAPSHOT_SCHEMA.names)
                    ),
                    batch_id,
                )

    def _of_latest_versions(
        self, log_df: DataFrame, days: Collection | None
    ) -> DataFrame:
        deliveries_by_source = self._deliveries.read(days).groupBy(
            col("source").alias("resent")
        )
        redelivered = deliveries_by_source.agg(
            F.min("batch_id").alias("first"), F.max("batch_id").alias("last")
        ).filter("first < last")
        is_superseded = (_source_path() == col("resent")) & (
            col("batch_id") < col("last")
        )
        return log_df.join(redelivered, is_superseded, "left_anti").drop("batch_id")


def _source_path() -> Column:
    return coalesce("archive_path", "file_path")

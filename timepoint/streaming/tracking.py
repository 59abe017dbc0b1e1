"""Streaming jobs over snapshots and archives: live arrivals, delays and alerts.

Each micro-batch is parsed once into a :mod:`log <timepoint.streaming.snapshot_log>`. Snapshots that arrive in
order for their feed are merged into the stored trip :mod:`state <timepoint.streaming.feed_state>` without
rereading the log. The state and the target table each receive a delta containing only the changes. A batch with
few agencies, such as one site's archive, reads only those agencies' row groups.

A late-arriving snapshot is inserted in sequence among the earlier ones. This can change a trip's times or
create a gap that retracts rows already written, even for trips absent from that snapshot. A file redelivered
with different content can do the same. In both cases, the state for that feed and day is rebuilt from the log.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE, epoch_to_local_time
from timepoint.keys import AGENCY_DAY_KEY, EDITION_KEY
from timepoint.operators.alerts import earliest_scheduled_times, late_predictions
from timepoint.operators.changes import arrival_corrections, as_delta, differences
from timepoint.operators.delays import delays_for_editions
from timepoint.operators.editions import editions_by_day, filter_in_force, list_editions
from timepoint.operators.realtime import (
    FEED_DAY,
    readable_snapshots_by_feed,
    valid_stop_updates,
)
from timepoint.operators.unions import union_all
from timepoint.session import run_concurrently
from timepoint.sources.scratch import ScratchDir, materialize
from timepoint.sources.warehouse import KeyFilter, StoredTable, Warehouse
from timepoint.streaming import feed_state
from timepoint.streaming.batches import start_stream, get_stream_folder
from timepoint.streaming.feed_state import PredictionMatcher
from timepoint.streaming.snapshot_log import (
    DAILY_ARCHIVES,
    LOOSE_SNAPSHOTS,
    SnapshotLog,
    SourceSpec,
)
from timepoint.tables import INT, TIMESTAMP_NTZ, LONG, struct_of

logger = logging.getLogger(__name__)

# Reads the rows of a stored table that a batch may affect, restricted by a key filter.
_Reader = Callable[[StoredTable, KeyFilter], DataFrame]


def ingest_archives(
    archives: DataFrame,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    every: str | None = None,
    publish_corrections: bool = False,
) -> StreamingQuery:
    """Maintain the arrivals table from a stream of daily archives, including late and redelivered ones.

    Arrivals derived from the archives overwrite any existing rows for the same agency and day. With
    ``publish_corrections``, each arrival that a batch inserts, updates or deletes is logged to a separate table.
    """

    def log_corrections(changes: DataFrame, batch_id: int) -> None:
        target = warehouse[tables.ARRIVAL_CORRECTIONS]
        if target.stamp() != batch_id:
            target.append(
                arrival_corrections(changes).withColumn("batch_id", lit(batch_id)),
                stamp=batch_id,
            )

    on_changes = log_corrections if publish_corrections else None
    live_table = LiveTable(
        warehouse,
        tables.ARRIVALS,
        _arrivals(zone),
        DAILY_ARCHIVES,
        whole_days=True,
        announce=on_changes,
    )
    return live_table.start(archives, every)


def track_trips(
    files: DataFrame,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each trip's latest accepted arrival times from a stream of snapshot files."""
    return LiveTable(warehouse, tables.LIVE_ARRIVALS, _arrivals(zone)).start(
        files, every
    )


def track_delays(
    files: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the live delay table, including the current day, from a stream of snapshot files."""
    validity_periods = materialize(
        list_editions(stop_times).select(*EDITION_KEY, "end_date")
    )
    timetable = _materialize_by_period(
        stop_times.drop("departure_time", "stop_headsign").join(
            validity_periods, EDITION_KEY
        )
    )

    def compute_delays(
        arrivals: DataFrame, runs: DataFrame, days: Sequence[str], scratch: ScratchDir
    ) -> DataFrame:
        editions = scratch.hold(
            editions_by_day(runs, filter_in_force(validity_periods, days))
        )
        return delays_for_editions(arrivals, filter_in_force(timetable, days), editions)

    return LiveTable(
        warehouse, tables.LIVE_DELAYS, _arrivals(zone), finish=compute_delays
    ).start(files, every)


def raise_late_alerts(
    files: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per run, based on the first prediction that it will be late."""
    schedule = _materialize_by_period(earliest_scheduled_times(stop_times))

    def find_late_predictions(entities: DataFrame, days: Sequence[str]) -> DataFrame:
        return late_predictions(
            entities, filter_in_force(schedule, days), zone=zone
        ).withColumn("slot", lit(0))

    matcher = PredictionMatcher(
        struct_of(stop_sequence=INT, polled_at=TIMESTAMP_NTZ, predicted_delay=LONG),
        find_late_predictions,
        min_by,
    )
    return LiveTable(warehouse, tables.LATE_ALERTS, matcher).start(files, every)


@dataclass(frozen=True)
class LiveTable:
    """An incrementally maintained table of the accepted predictions matched by ``watch``.

    Only the runs a batch may have changed are recomputed, or their entire agency-days if ``whole_days`` is set.
    ``finish`` builds the output rows from the matches, the affected runs, the batch's days and a scratch directory.
    ``announce`` receives the changes and the batch ID before the write, and may be called more than once per batch.
    """

    warehouse: Warehouse
    table: tables.Table
    watch: PredictionMatcher
    sources: SourceSpec = LOOSE_SNAPSHOTS
    whole_days: bool = False
    finish: (
        Callable[[DataFrame, DataFrame, Sequence[str], ScratchDir], DataFrame] | None
    ) = None
    announce: Callable[[DataFrame, int], None] | None = None

    def start(self, files: DataFrame, every: str | None) -> StreamingQuery:
        return start_stream(files, self.warehouse, self.table, self.take_batch, every)

    def take_batch(self, files: DataFrame, batch_id: int) -> None:
        """Process a batch. The state's committed batch ID prevents ingesting it twice; other steps are safe to retry."""
        snapshot_log = SnapshotLog(self.warehouse, self.table)
        state = Warehouse(
            self.warehouse.spark, get_stream_folder(self.warehouse, self.table)
        )[self.watch.state_table()]
        if is_new_batch := state.stamp() != batch_id:
            snapshot_log.add(files, self.sources, batch_id)
        if not (days := snapshot_log.days_of(batch_id)):
            return

        def apply_updates() -> None:
            agencies = snapshot_log.agencies_of(batch_id)

            def read_affected(
                stored_table: StoredTable, key_filter: KeyFilter
            ) -> DataFrame:
                return stored_table.read(days, agencies=agencies, narrow=key_filter)

            with ScratchDir(self.warehouse.spark) as scratch:
                if is_new_batch:
                    state.merge(
                        self._state_delta(
                            state, read_affected, snapshot_log, batch_id, scratch
                        ),
                        stamp=batch_id,
                    )
                self._update_table(state, read_affected, batch_id, days, scratch)
            self.warehouse[self.table].fold_deltas()
            if state.fold_deltas():
                state.expire()

        _, quarantined_days = run_concurrently(
            self.warehouse.spark,
            apply_updates,
            lambda: snapshot_log.report_faults(batch_id),
        )
        if quarantined_days:
            logger.warning(
                "%s: records of %s were quarantined",
                self.table.name,
                ", ".join(quarantined_days),
            )

    def _state_delta(
        self,
        state: StoredTable,
        read_affected: _Reader,
        snapshot_log: SnapshotLog,
        batch_id: int,
        scratch: ScratchDir,
    ) -> DataFrame:
        """Return state changes for the batch's trips. Only feeds with late or redelivered files reread the log."""
        snapshots = readable_snapshots_by_feed(snapshot_log.landed(batch_id))
        current_state = stale_state = state.read(partitions=[])
        if state.exists():
            known_feeds = read_affected(state, feed_state.of_feeds)
            feeds = scratch.hold(
                feed_state.get_affected_feeds(
                    known_feeds, snapshots, snapshot_log.feeds_retracted_by(batch_id)
                )
            )
            current_state = read_affected(
                state, _semi_join_filter(feeds.filter("NOT reopened"), FEED_DAY)
            )
            feeds_to_rebuild = feeds.filter("reopened")
            if days_to_rebuild := state.partitions_of(feeds_to_rebuild):
                snapshots = snapshots.unionByName(
                    scratch.hold(
                        snapshot_log.before(batch_id, feeds_to_rebuild, days_to_rebuild)
                    )
                )
                stale_state = read_affected(
                    state, _semi_join_filter(feeds_to_rebuild, FEED_DAY)
                )
        state_updates = feed_state.compute_state_updates(
            current_state, snapshots, self.watch, snapshot_log.days_of(batch_id)
        )
        return union_all(
            [
                state_updates,
                stale_state.select(
                    *self.watch.state_table().key, lit(True).alias("withdrawn")
                ),
            ]
        )

    def _update_table(
        self,
        state: StoredTable,
        read_affected: _Reader,
        batch_id: int,
        days: Sequence[str],
        scratch: ScratchDir,
    ) -> None:
        target = self.warehouse[self.table]
        changed_keys = state.keys_merged(batch_id)
        if self.whole_days:
            affected_keys = changed_keys.select(*AGENCY_DAY_KEY)
        else:
            affected_keys = feed_state.get_affected_runs(
                read_affected(state, feed_state.without_findings), changed_keys
            )
        affected_keys = scratch.hold(affected_keys.distinct())
        key_filter = _semi_join_filter(affected_keys, affected_keys.columns)
        matches = feed_state.get_accepted_matches(
            read_affected(state, key_filter),
            read_affected(state, feed_state.of_feeds),
            self.watch,
        )
        recomputed_df = self.table.conform(
            self.finish(matches, affected_keys, days, scratch)
            if self.finish
            else matches
        )
        changes = differences(
            read_affected(target, key_filter), recomputed_df, self.table.key
        )
        if self.announce:
            changes = scratch.hold(changes)
            self.announce(changes, batch_id)
        target.merge(as_delta(changes))


def _semi_join_filter(keys_df: DataFrame, join_key: list[str]) -> KeyFilter:
    return lambda df: df.join(keys_df, join_key, "left_semi")


def _arrivals(zone: str) -> PredictionMatcher:
    def extract_arrivals(entities: DataFrame, days: Sequence[str]) -> DataFrame:
        updates = valid_stop_updates(entities)
        return updates.withColumns(
            {
                "slot": col("stop_sequence"),
                "actual_arrival_time": epoch_to_local_time("epoch", zone),
            }
        )

    return PredictionMatcher(
        struct_of(stop_sequence=INT, actual_arrival_time=TIMESTAMP_NTZ),
        extract_arrivals,
        max_by,
    )


def _materialize_by_period(df: DataFrame) -> DataFrame:
    """Materialize a copy that survives timetable reloads, sorted so that batches can skip expired editions."""
    return materialize(df.orderBy("end_date", "agency", "trip_id"))

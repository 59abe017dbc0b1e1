"""Streaming state per feed and day, used to process new snapshots without rereading earlier ones.

The state is a DataFrame of *segments*. A segment records that a trip appeared in a feed's snapshots from
``first_snapshot`` to ``last_snapshot``, and may hold a match (``finding``) for one ``slot``, such as the
prediction for one stop. New snapshots produce segments of the same form, so an update is a merge: segments
after a trip's first gap are dropped, and each slot keeps one match. Each feed also has a row with a null
``trip_id`` that spans all of its snapshots, tracking the snapshot count and the ``last_file``.

Snapshots are numbered per feed, so an agency's feeds can advance independently. When the state is
read, a final merge concatenates the feeds in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from timepoint.keys import AGENCY_DAY_KEY, RUN_KEY
from timepoint.operators.realtime import (
    FEED_DAY,
    FILE,
    explode_trip_appearances,
    with_snapshot_numbers,
)
from timepoint.operators.unions import union_all
from timepoint.tables import BY_DAY, DATE, INT, LONG, STRING, Table, struct_of

_FEED_TRIP_KEY = [*FEED_DAY, "trip_id"]


class PredictionMatcher(NamedTuple):
    """Defines which predictions a stream tracks.

    ``find`` takes entities and their days and returns the matching stop updates, each with a ``slot`` and
    the ``details`` fields. ``keep`` is ``max_by`` to keep the last match per slot, or ``min_by`` for the first.
    """

    details: StructType
    find: Callable[[DataFrame, Sequence[str]], DataFrame]
    keep: Callable[[str, str], Column]

    def state_table(self) -> Table:
        """Return the definition of the state table, which each stream stores in its own directory."""
        segment_schema = struct_of(
            agency=STRING,
            archive_date=DATE,
            folder=STRING,
            trip_id=STRING,
            first_snapshot=LONG,
            last_snapshot=LONG,
            last_file=struct_of(file_path=STRING, archive_path=STRING),
            slot=INT,
            finding=struct_of(
                folder=STRING, snapshot_no=LONG, stop_pos=INT, details=self.details
            ),
        )
        return Table("state", segment_schema, BY_DAY).keyed([*_FEED_TRIP_KEY, "slot"])


def of_feeds(state: DataFrame) -> DataFrame:
    """Return the feed-level rows of the state."""
    return state.filter("trip_id IS NULL")


def without_findings(state: DataFrame) -> DataFrame:
    """Return the one segment per feed and trip that records only its snapshot range."""
    return state.filter("slot IS NULL")


def get_affected_feeds(
    state: DataFrame, snapshots_df: DataFrame, retracted_df: DataFrame
) -> DataFrame:
    """Return the distinct feed-days that have new snapshots or retractions.

    ``reopened`` is true for retractions, and when a new snapshot sorts at or before the last processed file.
    """
    first_files_df = snapshots_df.groupBy(*FEED_DAY).agg(
        F.min(struct(*FILE)).alias("first_file")
    )
    updated_feeds_df = first_files_df.join(_select_feed_state(state), FEED_DAY, "left")
    flagged_dfs = [
        updated_feeds_df.selectExpr(
            *FEED_DAY, "(first_file <= last_file) IS TRUE AS reopened"
        ),
        retracted_df.selectExpr(*FEED_DAY, "true AS reopened"),
    ]
    return (
        union_all(flagged_dfs)
        .groupBy(*FEED_DAY)
        .agg(bool_or("reopened").alias("reopened"))
    )


def compute_state_updates(
    state: DataFrame,
    snapshots_df: DataFrame,
    matcher: PredictionMatcher,
    days: Sequence[str],
) -> DataFrame:
    """Return updated segments for the feeds and trips in ``snapshots_df``. All other state is unaffected.

    Each snapshot must be readable, belong to ``days`` and sort after all those already processed for its feed.
    """
    feed_window = Window.partitionBy(*FEED_DAY).orderBy(*FILE)
    numbered_df = (
        snapshots_df.select(*FEED_DAY, *FILE)
        .join(_select_feed_state(state), FEED_DAY, "left")
        .withColumn(
            "snapshot_no",
            coalesce("last_snapshot", lit(-1)) + row_number().over(feed_window),
        )
    )
    feeds_df = (
        numbered_df.withColumn("next_file", lead("file_path").over(feed_window))
        .filter("next_file IS NULL")
        .withColumn("last_file", struct(*FILE))
        .selectExpr(
            *FEED_DAY,
            "0L AS first_snapshot",
            "snapshot_no AS last_snapshot",
            "last_file",
        )
    )
    appearances_df = explode_trip_appearances(
        with_snapshot_numbers(snapshots_df, numbered_df)
    ).filter("fault IS NULL")
    trip_keys_df = snapshots_df.select(
        *FEED_DAY, explode("entities.tripUpdate.trip.tripId").alias("trip_id")
    )
    segment_dfs = [
        state.join(trip_keys_df.distinct(), _FEED_TRIP_KEY, "left_semi"),
        appearances_df.selectExpr(
            *_FEED_TRIP_KEY,
            "snapshot_no AS first_snapshot",
            "snapshot_no AS last_snapshot",
        ),
        get_matches_by_segment(appearances_df, matcher, days),
    ]
    return union_all(
        [
            feeds_df,
            _to_state_segments(
                _merge_segments(union_all(segment_dfs), _FEED_TRIP_KEY, matcher),
                matcher,
            ),
        ]
    )


def get_matches_by_segment(
    appearances_df: DataFrame, matcher: PredictionMatcher, days: Sequence[str]
) -> DataFrame:
    """Return one segment per slot and range of consecutive snapshots in which a trip appears.

    A range is accepted or dropped as a whole, so only one match per slot is needed. Stop updates are shuffled
    by trip while still nested in their entities, then reduced with a hash aggregation.
    """
    island_id = col("snapshot_no") - dense_rank().over(
        Window.partitionBy(*_FEED_TRIP_KEY).orderBy("snapshot_no")
    )
    aggs = (
        matcher.keep(name, "reading_order").alias(name)
        for name in ["snapshot_no", "stop_pos", *matcher.details.names]
    )
    matches_df = (
        matcher.find(appearances_df.withColumn("missed", island_id), days)
        .withColumn("reading_order", expr(f"snapshot_no * {2**31} + stop_pos"))
        .groupBy(*_FEED_TRIP_KEY, "missed", "slot")
        .agg(
            F.min("snapshot_no").alias("first_snapshot"),
            F.max("snapshot_no").alias("last_snapshot"),
            *aggs,
        )
    )
    return _to_state_segments(matches_df, matcher)


def get_affected_runs(state: DataFrame, changed_keys_df: DataFrame) -> DataFrame:
    """Return the runs whose matches may be affected by the changed state keys, possibly with duplicates.

    Besides the runs of the changed segments, this includes the runs in a feed's first snapshot: whether such a
    run continues from the previous feed depends on snapshots that may not contain it.
    """
    boundary_runs_df = state.filter("first_snapshot = 0 AND slot IS NULL")
    boundary_runs_df = boundary_runs_df.join(
        changed_keys_df.filter("trip_id IS NULL"), AGENCY_DAY_KEY, "left_semi"
    )
    return (
        union_all([changed_keys_df, boundary_runs_df])
        .select(*RUN_KEY)
        .filter("trip_id IS NOT NULL")
    )


def get_accepted_matches(
    state: DataFrame, feeds_df: DataFrame, matcher: PredictionMatcher
) -> DataFrame:
    """Return the accepted match details per run and slot, after concatenating each agency's feeds in order."""
    snapshot_count = col("last_snapshot") + 1
    offset = (
        F.sum(snapshot_count).over(
            Window.partitionBy(*AGENCY_DAY_KEY).orderBy("folder")
        )
        - snapshot_count
    )
    segments_df = (
        state.filter("trip_id IS NOT NULL")
        .join(
            _select_feed_state(feeds_df).select(*FEED_DAY, offset.alias("before")),
            FEED_DAY,
        )
        .withColumns(
            {
                name: col(name) + col("before")
                for name in ("first_snapshot", "last_snapshot")
            }
        )
    )
    return (
        _merge_segments(segments_df, RUN_KEY, matcher)
        .filter("slot IS NOT NULL")
        .select(*RUN_KEY, *matcher.details.names)
    )


def _select_feed_state(state: DataFrame) -> DataFrame:
    return of_feeds(state).select(*FEED_DAY, "last_snapshot", "last_file")


def _to_state_segments(matches_df: DataFrame, matcher: PredictionMatcher) -> DataFrame:
    match_struct = struct(
        "folder",
        "snapshot_no",
        "stop_pos",
        struct(*matcher.details.names).alias("details"),
    )
    match_column = when(isnotnull("slot"), match_struct).alias("finding")
    return matches_df.select(
        *_FEED_TRIP_KEY, "first_snapshot", "last_snapshot", "slot", match_column
    )


def _merge_segments(
    segments_df: DataFrame, trip_key: Sequence[str], matcher: PredictionMatcher
) -> DataFrame:
    """Merge the segments before each trip's first gap into one row per trip and slot, with its match fields.

    Segments for the same slot never overlap. There is therefore no gap as long as the null-slot segments cover
    the running span, and matches can be ordered by their segments. The ``finding`` struct is flattened because
    Spark cannot use hash aggregation on structs.
    """
    running_window = Window.partitionBy(*trip_key).orderBy("first_snapshot")
    last_seen = when(isnull("slot"), col("last_snapshot"))
    span = (
        F.max(last_seen).over(running_window)
        - F.min("first_snapshot").over(running_window)
        + 1
    )
    covered_count = F.sum(last_seen - col("first_snapshot") + 1).over(running_window)
    fields = ["snapshot_no", "stop_pos", *matcher.details.names]
    flattened_columns = "finding.snapshot_no", "finding.stop_pos", "finding.details.*"
    return (
        segments_df.select(
            *trip_key, "slot", "first_snapshot", "last_snapshot", *flattened_columns
        )
        .withColumn("unbroken", span == covered_count)
        .filter("unbroken")
        .groupBy(*trip_key, "slot")
        .agg(
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
            *(matcher.keep(name, "first_snapshot").alias(name) for name in fields),
        )
    )

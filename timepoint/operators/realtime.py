"""Derive actual arrival times from a day's realtime snapshots.

Feeds publish predictions rather than observations, so the last prediction for a stop is the best
estimate of the arrival time. However, operators reuse trip ids within a day, and the second use would
overwrite the first with times that are hours off. Only a trip's first session (a series of consecutive
snapshots in which it appears) is therefore accepted.

These functions take a snapshot DataFrame (see :mod:`timepoint.sources.snapshots`) and scan it several
times for different columns. Pass a materialized DataFrame to avoid parsing the text repeatedly.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    dense_rank,
    explode,
    expr,
    get,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE, epoch_to_local_time
from timepoint.functions.text import is_full_match
from timepoint.keys import AGENCY_DAY_KEY, RUN_KEY, VISIT_KEY
from timepoint.operators.ordering import with_row_number
from timepoint.operators.sizing import deal_by
from timepoint.operators.unions import union_all

VERDICTS = [
    "accepted",
    "no_trip_update",
    "not_scheduled",
    "no_trip_id",
    "repeated",
    "after_gap",
]

FEED_DAY = [*AGENCY_DAY_KEY, "folder"]

# Columns that identify a snapshot and define its sort order within a day.
FILE = ["file_path", "archive_path"]

_EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"

# Estimated stop updates per entity, used to size partitions without scanning the updates to count them.
_UPDATES_PER_ENTITY = 20


def readable_snapshots_by_feed(snapshots: DataFrame) -> DataFrame:
    """Return readable snapshots with their :data:`FEED_DAY` columns, where ``folder`` is the feed's sort key."""
    return snapshots.filter("readable").withColumn("folder", concat("feed", lit("/")))


def number_snapshots(snapshots: DataFrame) -> DataFrame:
    """Number the readable snapshots from 0 per agency and day, ordered by path.

    Only the paths are sorted, separately for each feed, and the numbers are joined back by file.
    """
    readable = readable_snapshots_by_feed(snapshots)
    numbers = with_row_number(
        readable.select(*FEED_DAY, *FILE), AGENCY_DAY_KEY, "folder", FILE, "snapshot_no"
    )
    return with_snapshot_numbers(readable, numbers)


def with_snapshot_numbers(snapshots: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add ``snapshot_no`` to each snapshot by looking up its file in ``numbers``.

    The join uses a shuffle hash hint: materialized snapshots compress so well that Spark would
    otherwise broadcast them to the few tasks that hold the numbers.
    """
    lookup = numbers.selectExpr(
        "file_path AS path", "archive_path AS archive", "snapshot_no"
    ).hint("shuffle_hash")
    return snapshots.join(
        lookup, expr("file_path = path AND archive_path <=> archive")
    ).drop("path", "archive")


def entity_rejection_reason(entity: Column) -> Column:
    """Return the entity's rejection reason, or null if it is a valid update for a scheduled trip."""
    update = entity["tripUpdate"]
    return when(update.isNull(), "no_trip_update").otherwise(
        _trip_rejection_reason(update["trip"])
    )


def explode_entities(snapshots: DataFrame) -> DataFrame:
    """Return one row per entity, with ``entity_pos``, ``trip_id``, ``stop_updates`` and a nullable ``fault``."""
    # With an inner explode, Spark would evaluate the array a second time just to check whether it is empty.
    entities = snapshots.selectExpr(
        "*", "posexplode_outer(entities) AS (entity_pos, entity)"
    )
    return (
        entities.filter("entity_pos IS NOT NULL")
        .drop("entities")
        .withColumns(
            {
                "trip_id": col("entity.tripUpdate.trip.tripId"),
                "stop_updates": col("entity.tripUpdate.stopTimeUpdate"),
                "fault": entity_rejection_reason(col("entity")),
            }
        )
    )


def explode_trip_appearances(snapshots: DataFrame) -> DataFrame:
    """Like :func:`explode_entities`, but set ``fault`` to ``repeated`` after a trip's first entity in a file.

    Duplicates are detected by sorting the trip ids within each file. If a feed uses one id for all its
    trips, that id therefore counts only once per snapshot before any shuffle.
    """

    def index_trip_id(entity: Column, position: Column) -> Column:
        trip = entity["tripUpdate"]["trip"]
        return struct(
            when(_trip_rejection_reason(trip).isNull(), trip["tripId"]).alias("id"),
            position.alias("at"),
        )

    def flag_duplicates(sorted_ids: Column) -> Column:
        flags = transform(
            sorted_ids,
            lambda entry, i: struct(
                entry.at, (entry.id == get(sorted_ids, i - 1).id).alias("again")
            ),
        )
        return sort_array(flags)["again"]

    # The outer transform binds the sorted ids to a lambda variable, so they aren't re-sorted for each entity.
    duplicate_flags = transform(
        array(sort_array(transform("entities", index_trip_id))), flag_duplicates
    )[0]
    trip_ids = col("entities.tripUpdate.trip.tripId")
    flags_or_empty = when(
        size(array_distinct(trip_ids)) < size(trip_ids), duplicate_flags
    ).otherwise(array())
    zipped = arrays_zip(
        col("entities.tripUpdate").alias("tripUpdate"), flags_or_empty.alias("again")
    )
    entities = explode_entities(
        snapshots.filter("size(entities) > 0").withColumn("entities", zipped)
    )
    return entities.withColumn(
        "fault", coalesce("fault", when(col("entity.again"), "repeated"))
    )


def classify_entities(snapshots: DataFrame) -> DataFrame:
    """Label each entity in the readable snapshots with a ``verdict`` from :data:`VERDICTS`."""
    entities = explode_trip_appearances(number_snapshots(snapshots))
    valid_entities = _with_first_session(entities, snapshots)
    verdict = "coalesce(fault, IF(snapshot_no <= accepted_until, 'accepted', 'after_gap')) AS verdict"
    return union_all([valid_entities, entities.filter("fault IS NOT NULL")]).selectExpr(
        "*", verdict
    )


def trip_sessions_by_feed(snapshots: DataFrame) -> DataFrame:
    """Return one row per session: a series of consecutive snapshots of one feed in which a trip appears."""
    trip_keys = [*FEED_DAY, "trip_id"]
    # Gaps and islands: the snapshot number minus its rank is constant within a session.
    session_key = col("snapshot_no") - dense_rank().over(
        Window.partitionBy(*trip_keys).orderBy("snapshot_no")
    )
    # Prune the stop updates, which make up most of the data.
    trips = snapshots.withColumn("entities", col("entities.tripUpdate.trip"))
    return (
        number_snapshots(trips)
        .withColumn("trip", explode("entities"))
        .filter(_trip_rejection_reason(col("trip")).isNull())
        .withColumn("trip_id", col("trip.tripId"))
        .withColumn("missed", session_key)
        .groupBy(*trip_keys, "missed")
        .agg(
            F.min("snapshot_no").alias("first_snapshot"),
            F.max("snapshot_no").alias("last_snapshot"),
            min_by("polled_at", "snapshot_no").alias("came_at"),
            max_by("polled_at", "snapshot_no").alias("left_at"),
        )
        .drop("missed")
    )


def number_trip_sessions(sessions: DataFrame) -> DataFrame:
    """Number each trip's sessions from 1 as ``stretch_no``. A session continuing in the next feed keeps its number."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("first_snapshot")
    after_gap = col("first_snapshot") > lag("last_snapshot").over(run_window) + 1
    flagged = sessions.withColumn("after_gap", after_gap)
    return flagged.withColumn(
        "stretch_no", (count_if("after_gap").over(run_window) + 1).cast("int")
    )


def explode_stop_updates(entities: DataFrame) -> DataFrame:
    """Return one row per stop update, with ``stop_pos``, ``stop_sequence`` and the arrival time as ``epoch``."""
    arrival_time = col("stop_update.arrival.time")
    updates = entities.selectExpr(
        "*", "posexplode(stop_updates) AS (stop_pos, stop_update)"
    )
    return updates.drop("stop_updates").withColumns(
        {
            "stop_sequence": col("stop_update.stopSequence"),
            "epoch": when(
                is_full_match(arrival_time, _EPOCH_SECONDS_PATTERN),
                arrival_time.try_cast("long"),
            ),
        }
    )


def valid_stop_updates(entities: DataFrame) -> DataFrame:
    """Return the stop updates that have a stop sequence and a predicted arrival in epoch seconds."""
    return explode_stop_updates(entities).filter(
        "stop_sequence IS NOT NULL AND epoch IS NOT NULL"
    )


def accepted_predictions(
    snapshots: DataFrame, timezone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the valid stop updates of all accepted entities.

    ``predicted_time`` is local to ``timezone``. ``reading_order`` packs the snapshot number and array
    position into one integer, which allows hash aggregation where a struct would force a sort.

    A trip appears in every snapshot of its first session, so snapshot numbers can be derived from row numbers.
    The stop updates are therefore shuffled only once, by trip.
    """
    entities = _with_first_session(
        explode_trip_appearances(readable_snapshots_by_feed(snapshots)), snapshots
    )
    row_number = F.row_number().over(Window.partitionBy(*RUN_KEY).orderBy(*FILE))
    numbered = entities.withColumn("snapshot_no", col("accepted_from") + row_number - 1)
    accepted = numbered.filter("snapshot_no <= accepted_until")
    return valid_stop_updates(accepted).withColumns(
        {
            "predicted_time": epoch_to_local_time("epoch", timezone),
            "reading_order": expr(f"snapshot_no * {2**31} + stop_pos"),
        }
    )


def actual_arrivals(snapshots: DataFrame, timezone: str = DEFAULT_ZONE) -> DataFrame:
    """Return each visit's last accepted prediction by ``reading_order``, which may not be the maximum time."""
    last_epoch = max_by("epoch", "reading_order")
    return (
        accepted_predictions(snapshots, timezone)
        .groupBy(*VISIT_KEY)
        .agg(epoch_to_local_time(last_epoch, timezone).alias("actual_arrival_time"))
    )


def rejected_records(snapshots: DataFrame) -> DataFrame:
    """Return invalid archives, files, entities and stop updates with their location, reason and content."""
    unreadable_files = snapshots.filter("NOT readable").selectExpr(
        "*",
        """CASE WHEN file_path IS NULL THEN 'damaged_archive'
                WHEN unreadable_text = '' THEN 'empty_file'
                ELSE 'unreadable_file' END AS reason""",
        "unreadable_text AS content",
    )
    entities = explode_entities(snapshots)
    missing_trip_id = entities.filter("fault = 'no_trip_id'").selectExpr(
        "*", "fault AS reason", "to_json(entity) AS content"
    )
    invalid_updates = (
        explode_stop_updates(entities.filter("fault IS NULL"))
        .filter("stop_sequence IS NULL OR epoch IS NULL")
        .selectExpr(
            "*",
            """CASE WHEN stop_sequence IS NULL THEN 'no_stop_sequence'
                    WHEN stop_update.arrival.time IS NULL THEN 'no_arrival_time'
                    ELSE 'bad_arrival_time' END AS reason""",
            "to_json(stop_update) AS content",
        )
    )
    return tables.ARCHIVE_QUARANTINE.conform(
        union_all([unreadable_files, missing_trip_id, invalid_updates])
    )


def _with_first_session(entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join valid entities to the bounds of their trip's first session, ``accepted_from`` and ``accepted_until``."""
    first_sessions = (
        number_trip_sessions(trip_sessions_by_feed(snapshots))
        .filter("stretch_no = 1")
        .groupBy(*RUN_KEY)
        .agg(
            F.min("first_snapshot").alias("accepted_from"),
            F.max("last_snapshot").alias("accepted_until"),
        )
    )
    (entity_count,) = snapshots.selectExpr(
        "coalesce(sum(array_size(entities.tripUpdate.trip.tripId)), 0)"
    ).first()
    repartition_by_run = partial(
        deal_by, keys=RUN_KEY, rows=entity_count * _UPDATES_PER_ENTITY
    )
    return repartition_by_run(entities.filter("fault IS NULL")).join(
        repartition_by_run(first_sessions), RUN_KEY
    )


def _trip_rejection_reason(trip: Column) -> Column:
    """Return the trip's rejection reason, or null if it is valid.

    A missing schedule relationship defaults to ``SCHEDULED``, per the GTFS-Realtime specification.
    """
    is_unscheduled = trip["scheduleRelationship"] != "SCHEDULED"
    return when(is_unscheduled, "not_scheduled").when(
        trip["tripId"].isNull(), "no_trip_id"
    )

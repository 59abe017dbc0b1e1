"""Read GTFS-Realtime snapshots: one JSON document per poll of a feed.

Standalone and archived files are both parsed into a *snapshot DataFrame*, with one row per file:

``agency``, ``feed``, ``archive_date``, ``file_path``
    where the file is stored
``archive_path``
    the source archive; null for a standalone file
``polled_at``, ``received_at``
    the poll and arrival timestamps; null for an archived file
``readable``, ``entities``
    whether the text is exactly one complete JSON object, and if so its list of entities
``unreadable_text``
    the raw text of an unreadable file

A corrupt archive appears as one unreadable row with a null ``file_path``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from timepoint.functions import paths
from timepoint.sources.archives import (
    limit_arrow_batch_size,
    resolve_staged_members,
    stage_members,
)
from timepoint.sources.scratch import ScratchDir
from timepoint.tables import DATE, BOOLEAN, INT, TIMESTAMP_NTZ, LONG, STRING, struct_of

# Feeds encode times as either numbers or numeric strings; the string type accepts both.
_STOP_UPDATE_SCHEMA = struct_of(stopSequence=INT, arrival=struct_of(time=STRING))
_TRIP_SCHEMA = struct_of(tripId=STRING, scheduleRelationship=STRING)
_ENTITY_SCHEMA = struct_of(
    tripUpdate=struct_of(
        trip=_TRIP_SCHEMA, stopTimeUpdate=ArrayType(_STOP_UPDATE_SCHEMA)
    )
)
_ENVELOPE_SCHEMA = struct_of(
    parts=ArrayType(struct_of(entity=ArrayType(_ENTITY_SCHEMA), seal=LONG)),
    faulty=STRING,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

SNAPSHOT_SCHEMA = struct_of(
    agency=STRING,
    feed=STRING,
    archive_date=DATE,
    file_path=STRING,
    archive_path=STRING,
    polled_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    readable=BOOLEAN,
    entities=ArrayType(_ENTITY_SCHEMA),
    unreadable_text=STRING,
)
STAGED_SNAPSHOT_SCHEMA = StructType(
    [
        *SNAPSHOT_SCHEMA,
        *struct_of(damaged=BOOLEAN, member_no=LONG, void=ArrayType(LONG)),
    ]
)


def read_snapshots(files: DataFrame) -> DataFrame:
    """Parse standalone files into a snapshot DataFrame, ignoring any that are not trip-update snapshots."""
    with_metadata_df = files.withColumns(
        {
            "agency": paths.segment("file_path", 2),
            "archive_date": paths.snapshot_day("file_path"),
            "archive_path": lit(None).cast("string"),
        }
    )
    return _parse_snapshots(with_metadata_df.filter("archive_date IS NOT NULL"))


def read_archived_snapshots(
    archives: DataFrame, scratch: ScratchDir, agencies: Sequence[str] | None = None
) -> DataFrame:
    """Read daily archives into a snapshot DataFrame, staged in ``scratch`` to extract and parse them only once."""
    with limit_arrow_batch_size(archives.sparkSession):
        staged_df = scratch.hold(stage_archived_snapshots(archives, agencies))
    return resolve_staged_members(staged_df).select(*SNAPSHOT_SCHEMA.names)


def stage_archived_snapshots(
    archives: DataFrame, agencies: Sequence[str] | None = None
) -> DataFrame:
    """Parse the output of :func:`~timepoint.sources.archives.stage_members` into :data:`STAGED_SNAPSHOT_SCHEMA`.

    The result can be used directly as a snapshot DataFrame unless a row invalidates members through ``void``.
    """
    staged_df = stage_members(archives, agencies).filter(
        "member_no IS NOT NULL OR damaged OR size(void) > 0"
    )
    members_df = staged_df.withColumnsRenamed(
        {"member_path": "file_path", "member_text": "file_text"}
    )
    files_df = members_df.withColumns(
        {name: lit(None).cast(TIMESTAMP_NTZ) for name in ("polled_at", "received_at")}
    )
    return _parse_snapshots(files_df).select(*STAGED_SNAPSHOT_SCHEMA.names)


def _parse_snapshots(files: DataFrame) -> DataFrame:
    """Parse each file and validate in the same pass that it contains exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array and followed by a sentinel (``seal``) containing its hash. The sentinel
    parses as the second element only if the text is one complete value. A type mismatch also marks
    the record as corrupt but leaves the file readable, so only these rare files are parsed again to
    distinguish type mismatches from malformed JSON.
    """
    checksum = xxhash64("file_text")
    wrapped_json = concat(
        lit('{"parts":['),
        "file_text",
        lit(',{"seal":'),
        checksum.cast("string"),
        lit("}]}"),
    )
    # The generator blocks predicate pushdown, which would otherwise repeat the parse for each filter.
    envelope = explode(
        array(from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    parsed_df = files.withColumn("envelope", envelope)
    document = get("envelope.parts", 0)
    is_single_object = document.isNotNull() & get("envelope.parts", 1)[
        "seal"
    ].eqNullSafe(checksum)
    is_valid_json = isnull("envelope.faulty") | try_parse_json("file_text").isNotNull()
    is_readable = col("readable")
    return (
        parsed_df.withColumn("readable", is_single_object & is_valid_json)
        .withColumns(
            {
                "feed": paths.segment("file_path", 3),
                "entities": when(is_readable, coalesce(document["entity"], array())),
                "unreadable_text": when(~is_readable, col("file_text")),
            }
        )
        .drop("envelope", "file_text")
    )

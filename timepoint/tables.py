"""Names, schemas and partitioning of all tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from timepoint.keys import RUN_KEY, VISIT_KEY

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: a table is partitioned by ``column``, which is computed from the SQL ``expression``."""

    column: str
    kind: DataType
    expression: str


@dataclass(frozen=True)
class Table:
    """A table definition, independent of storage location. Rows with the same ``key`` are replaced together."""

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def order(self) -> list[str]:
        """The columns used to sort rows within each data file."""
        return ["agency"] if "agency" in self.columns else list(self.key)

    def path_in(self, folder: str) -> str:
        """Return this table's plain Parquet path under ``folder``."""
        return f"{folder}/{self.name}.parquet"

    def home_in(self, folder: str) -> str:
        """Return the warehouse directory that stores this table's versions."""
        return f"{folder}/{self.name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the table's columns, dropping all others."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def variant(self, name: str, **extra_fields: DataType) -> Table:
        """Return a copy of this table with a new name and optional extra columns."""
        return replace(
            self,
            name=name,
            schema=StructType([*self.schema, *struct_of(**extra_fields)]),
        )

    def cut(self, partitioning: Partitioning | None) -> Table:
        """Return a copy of this table with the given partitioning."""
        return replace(self, partitioning=partitioning)

    def keyed(self, key: Sequence[str]) -> Table:
        """Return a copy of this table with the given key, which must determine the partition."""
        return replace(self, key=tuple(key))


# Fact tables are partitioned by day only: agency is too high-cardinality and skewed to partition on as well.
BY_DAY = Partitioning("archive_date", DATE, "archive_date")
BY_START_DATE = Partitioning("start_date", DATE, "start_date")
# Stop times are large enough to partition by edition, so a merge leaves other editions untouched. The
# agency is hashed because names may differ in ways that file systems ignore.
BY_EDITION = Partitioning("edition", STRING, "concat_ws('_', start_date, md5(agency))")

TIMETABLE_FILES = Table(
    "timetable_files", struct_of(file_path=STRING, file_text=STRING)
)
FEED_SNAPSHOTS = Table(
    "feed_snapshots",
    struct_of(
        file_path=STRING,
        polled_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        file_text=STRING,
    ),
)
NUMBERED_POLLS = FEED_SNAPSHOTS.variant("numbered_polls", snapshot_no=LONG)
FEED_ARCHIVES = Table(
    "feed_archives",
    struct_of(file_path=STRING, received_at=TIMESTAMP_NTZ, file_bytes=BINARY),
)

_EDITION_BASE = Table("", struct_of(agency=STRING, start_date=DATE), BY_START_DATE)
STOP_TIMES = _EDITION_BASE.variant(
    "stop_times",
    trip_id=STRING,
    stop_sequence=INT,
    stop_id=STRING,
    arrival_time=INT,
    departure_time=INT,
    stop_headsign=STRING,
).cut(BY_EDITION)
STOPS = _EDITION_BASE.variant(
    "stops",
    stop_id=STRING,
    stop_name=STRING,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    location_type=INT,
    parent_station=STRING,
)
TRIPS = _EDITION_BASE.variant(
    "trips",
    trip_id=STRING,
    route_id=STRING,
    direction_id=INT,
    service_id=STRING,
    block_id=STRING,
)
SCHEDULED_SECTIONS = _EDITION_BASE.variant(
    "scheduled_sections", trip_id=STRING, o_id=STRING, d_id=STRING, section_time=LONG
)
SERVICE_DAYS = Table("service_days", struct_of(service_id=STRING, service_date=DATE))

_RUN_BASE = Table(
    "", struct_of(agency=STRING, archive_date=DATE, trip_id=STRING), BY_DAY
)
ARRIVALS = _RUN_BASE.variant(
    "arrivals", stop_sequence=INT, actual_arrival_time=TIMESTAMP_NTZ
).keyed(VISIT_KEY)
ARRIVAL_CHANGES = ARRIVALS.variant("arrival_changes", outcome=STRING)
ARRIVAL_CORRECTIONS = _RUN_BASE.variant(
    "arrival_corrections",
    stop_sequence=INT,
    old_time=TIMESTAMP_NTZ,
    new_time=TIMESTAMP_NTZ,
    change_kind=STRING,
    batch_id=LONG,
)
DELAYS = _RUN_BASE.variant(
    "delays",
    stop_sequence=INT,
    stop_id=STRING,
    arrival_time=TIMESTAMP_NTZ,
    actual_arrival_time=TIMESTAMP_NTZ,
    delay=LONG,
).keyed(VISIT_KEY)
CLEAN_DELAYS = DELAYS.variant("clean_delays")
STATION_DELAYS = DELAYS.variant("station_delays")
VISITS = DELAYS.variant("visits", start_date=DATE)
SECTION_DELAYS = _RUN_BASE.variant(
    "section_delays", o_id=STRING, d_id=STRING, delay=LONG
)

STATION_TRIPS = Table("station_trips", struct_of(agency=STRING, trip_id=STRING))
STOP_AUDIT = STOPS.variant("stop_audit", variants=LONG).cut(None)
STOP_HISTORY = Table(
    "stop_history",
    struct_of(
        agency=STRING,
        stop_id=STRING,
        valid_from=DATE,
        valid_to=DATE,
        stop_name=STRING,
        stop_lat=DOUBLE,
        stop_lon=DOUBLE,
        location_type=INT,
        parent_station=STRING,
    ),
)
DAILY_COVERAGE = Table(
    "daily_coverage",
    struct_of(agency=STRING, archive_date=DATE, trips=BINARY, visits=BINARY),
    BY_DAY,
)

SPARE_FOLDERS = Table("spare_folders", struct_of(table_name=STRING, folder=STRING))
REJECTED_FILES = Table("rejected_files", struct_of(file_path=STRING, reason=STRING))
REJECTED_TRIP_FILES = REJECTED_FILES.variant("rejected_trip_files")
ARCHIVE_QUARANTINE = Table(
    "archive_quarantine",
    struct_of(
        agency=STRING,
        archive_date=DATE,
        archive_path=STRING,
        file_path=STRING,
        entity_pos=INT,
        stop_pos=INT,
        reason=STRING,
        content=STRING,
    ),
    BY_DAY,
)
SNAPSHOT_QUARANTINE = ARCHIVE_QUARANTINE.variant("snapshot_quarantine")
ARCHIVE_AUDIT = Table(
    "archive_audit",
    struct_of(
        archive_path=STRING,
        archive_date=DATE,
        packed_bytes=LONG,
        status=STRING,
        files=LONG,
        unpacked_bytes=LONG,
        snapshots=LONG,
        agencies=LONG,
        misfiled=LONG,
    ),
)

LIVE_ARRIVALS = ARRIVALS.variant("live_arrivals")
LIVE_DELAYS = DELAYS.variant("live_delays")
ACCEPTED_PREDICTIONS = _RUN_BASE.variant(
    "accepted_predictions",
    stop_sequence=INT,
    snapshot_no=LONG,
    stop_pos=INT,
    predicted_time=TIMESTAMP_NTZ,
)
LATE_ALERTS = _RUN_BASE.variant(
    "late_alerts", stop_sequence=INT, polled_at=TIMESTAMP_NTZ, predicted_delay=LONG
).keyed(RUN_KEY)
_WINDOW_BASE = Table(
    "",
    struct_of(agency=STRING, window_start=TIMESTAMP_NTZ),
    Partitioning("day", DATE, "CAST(window_start AS DATE)"),
)
FEED_HEALTH = _WINDOW_BASE.variant(
    "feed_health",
    files=LONG,
    unreadable_files=LONG,
    late_files=LONG,
    entities=LONG,
    no_trip_id=LONG,
)
PUNCTUALITY_WINDOWS = _WINDOW_BASE.variant(
    "punctuality_windows", visits=LONG, late=LONG, mean_delay=DOUBLE, total_delay=LONG
)
DISRUPTIONS = Table(
    "disruptions",
    struct_of(
        agency=STRING,
        route_id=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        late_visits=LONG,
        max_delay=LONG,
    ),
    Partitioning("day", DATE, "CAST(ended_at AS DATE)"),
)

TABLES_BY_NAME = {
    table.name: table
    for table in list(globals().values())
    if isinstance(table, Table) and table.name
}

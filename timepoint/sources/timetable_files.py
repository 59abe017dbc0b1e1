"""Parse GTFS timetable files into typed tables.

Column order can differ between files, but Spark's CSV reader applies one header to every file in
a scan. This module resolves each file's header to column positions, so a single scan can read
every layout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    concat,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from timepoint import tables
from timepoint.functions import paths, text
from timepoint.functions.clock import clock_seconds
from timepoint.keys import EDITION_KEY
from timepoint.operators.unions import union_all
from timepoint.session import get_shuffle_partitions

_LINES_PER_CHUNK = 200_000


@dataclass(frozen=True)
class GtfsFileSpec:
    """Parsing rules for one GTFS file type. Columns without a parser are kept as unmodified strings."""

    file_name: str
    table: tables.Table
    required: Sequence[str]
    parsers: Mapping[str, Callable[[str], Column]]

    @property
    def fields(self) -> list[str]:
        return [name for name in self.table.columns if name not in EDITION_KEY]


STOP_TIME_FILES = GtfsFileSpec(
    "stop_times.txt",
    tables.STOP_TIMES,
    required=["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"],
    parsers={
        "stop_sequence": text.whole_number,
        "arrival_time": clock_seconds,
        "departure_time": clock_seconds,
    },
)
STOP_FILES = GtfsFileSpec(
    "stops.txt",
    tables.STOPS,
    required=["stop_id"],
    parsers={
        "stop_lat": text.decimal_number,
        "stop_lon": text.decimal_number,
        "location_type": text.whole_number,
    },
)
TRIP_FILES = GtfsFileSpec(
    "trips.txt",
    tables.TRIPS,
    required=["trip_id"],
    parsers={"direction_id": text.whole_number},
)


def read_records(
    files_df: DataFrame, spec: GtfsFileSpec, agencies: Sequence[str] | None = None
) -> DataFrame:
    """Return one typed row for each non-empty data line of each valid file.

    Lines are repartitioned in large contiguous chunks before parsing. This spreads a very large file
    across many tasks and keeps the result clustered well enough to write without another shuffle.
    """
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    positions = struct(
        *(array_position("header", name).alias(name) for name in spec.fields)
    )
    lines_df = (
        _validate_files(files_df, spec, agencies)
        .filter("reason IS NULL")
        .withColumns(
            {"positions": positions, "part": xxhash64("file_path", "file_text")}
        )
        .select(
            *EDITION_KEY, "part", "positions", posexplode(text.split_lines("file_text"))
        )
        .filter("pos > 0 AND col != ''")
        .repartition(num_partitions, "part", expr(f"pos DIV {_LINES_PER_CHUNK}"))
        .select(*EDITION_KEY, "positions", text.split_csv_fields("col").alias("fields"))
    )
    # A missing column has position 0, so its index is out of bounds and yields null.
    raw_df = lines_df.selectExpr(
        *EDITION_KEY,
        *(
            f"get(fields, CAST(positions.{name} AS INT) - 1) AS {name}"
            for name in spec.fields
        ),
    )
    values_df = raw_df.withColumns(
        {name: text.field_value(col(name)) for name in spec.fields}
    )
    return values_df.withColumns(
        {name: parse(name) for name, parse in spec.parsers.items()}
    )


def rejected_files(
    files_df: DataFrame,
    specs: Sequence[GtfsFileSpec],
    agencies: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct files that :func:`read_records` rejects, with the rejection reason."""
    validated_dfs = (
        _validate_files(files_df, spec, agencies).select("file_path", "reason")
        for spec in specs
    )
    return union_all(validated_dfs).filter("reason IS NOT NULL").distinct()


def _validate_files(
    files_df: DataFrame, spec: GtfsFileSpec, agencies: Sequence[str] | None
) -> DataFrame:
    """Return the files matching ``spec`` with their edition key, header and rejection reason (null if valid)."""
    first_line = regexp_replace(
        substring_index("file_text", "\n", 1), "\\A\ufeff|\r\\z", ""
    )
    files_df = files_df.filter(
        paths.is_timetable_file("file_path", spec.file_name)
    ).withColumns(
        {
            "agency": paths.segment("file_path", -3),
            "start_date": paths.iso_day(paths.segment("file_path", -2)),
            "header": transform(text.split_csv_fields(first_line), text.field_value),
        }
    )
    if agencies is not None:
        files_df = files_df.filter(col("agency").isin(list(agencies)))
    missing_columns = array_join(array_except(lit(list(spec.required)), "header"), ", ")
    return files_df.withColumn(
        "reason",
        when(isnull("start_date"), "folder is not a date")
        .when(col("file_text") == "", "file is empty")
        .when(missing_columns != "", concat(lit("header lacks "), missing_columns)),
    )

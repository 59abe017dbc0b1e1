"""Conflict detection, current state and change history for stops across editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lag,
    max_by,
    struct,
    when,
)

from timepoint import tables
from timepoint.functions.geo import is_valid_position
from timepoint.keys import EDITION_KEY, STOP_KEY
from timepoint.operators.editions import list_editions
from timepoint.operators.ordering import first_per_group, nulls_last

STOP_ATTRIBUTES = [
    "stop_name",
    "stop_lat",
    "stop_lon",
    "location_type",
    "parent_station",
]


def conflicting_stops(stops: DataFrame) -> DataFrame:
    """Return the stops whose attributes differ across rows, with the number of distinct ``variants``."""
    # Wrap the attributes in a struct so that rows with a null attribute are still counted.
    variant_count = count_distinct(struct(*STOP_ATTRIBUTES)).alias("variants")
    return (
        stops.filter("stop_id IS NOT NULL")
        .groupBy(*STOP_KEY)
        .agg(variant_count)
        .filter("variants > 1")
    )


def audit_stops(stops: DataFrame) -> DataFrame:
    """Return all rows of each conflicting stop so that its variants can be compared."""
    return tables.STOP_AUDIT.conform(stops.join(conflicting_stops(stops), STOP_KEY))


def stop_directory(stops: DataFrame) -> DataFrame:
    """Return one record per stop from its latest edition, with invalid coordinates set to null.

    ``station_id`` is the parent station, or the stop's own id if it has no parent.
    """
    order_cols = [
        desc("start_date"),
        *nulls_last("stop_name", "stop_lat", "stop_lon", "parent_station"),
    ]
    has_valid_position = is_valid_position("stop_lat", "stop_lon")
    return first_per_group(
        stops.filter("stop_id IS NOT NULL"), STOP_KEY, order_cols
    ).select(
        *STOP_KEY,
        "start_date",
        "stop_name",
        coalesce("parent_station", "stop_id").alias("station_id"),
        when(has_valid_position, col("stop_lat")).alias("stop_lat"),
        when(has_valid_position, col("stop_lon")).alias("stop_lon"),
    )


def stop_positions(stops: DataFrame) -> DataFrame:
    """Return each stop's coordinates, excluding stops without a valid position."""
    valid_stops = stop_directory(stops).filter("stop_lat IS NOT NULL")
    return valid_stops.select(*STOP_KEY, "stop_lat", "stop_lon")


def with_stations(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the ``station_id`` of each row's stop, falling back to ``stop_id`` for unmatched stops."""
    stations = stop_directory(stops).select(*STOP_KEY, "station_id")
    joined = rows.join(stations, STOP_KEY, "left")
    return joined.withColumn("station_id", coalesce("station_id", "stop_id"))


def stop_history(stops: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stops, merging consecutive editions with unchanged attributes into one version.

    ``valid_to`` is the start date of the first edition after the version, or null if the version is current.
    """
    edition_stops = first_per_group(
        stops.filter("stop_id IS NOT NULL"),
        [*EDITION_KEY, "stop_id"],
        nulls_last(*STOP_ATTRIBUTES),
    ).join(list_editions(stops), EDITION_KEY)
    stop_window = Window.partitionBy(*STOP_KEY).orderBy("start_date")
    attributes = struct(*STOP_ATTRIBUTES)
    is_contiguous = lag("end_date").over(stop_window) == col("start_date")
    is_same_version = is_contiguous & (lag(attributes).over(stop_window) == attributes)
    versions = (
        edition_stops.withColumn(
            "opens", when(is_same_version, None).otherwise(col("start_date"))
        )
        .withColumn("valid_from", F.max("opens").over(stop_window))
        .groupBy(*STOP_KEY, "valid_from", *STOP_ATTRIBUTES)
        .agg(max_by("end_date", "start_date").alias("valid_to"))
    )
    return tables.STOP_HISTORY.conform(versions)

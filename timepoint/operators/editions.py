"""Validity periods and point-in-time joins for timetable editions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lag, lead, lit

from timepoint.keys import AGENCY_DAY_KEY, EDITION_KEY
from timepoint.sources.scratch import materialize


def edition_covers_day_expr() -> str:
    """Return a SQL predicate testing whether ``archive_date`` is within an edition's validity period."""
    return (
        "archive_date >= start_date AND (end_date IS NULL OR archive_date < end_date)"
    )


def list_editions(timetable: DataFrame) -> DataFrame:
    """List the editions with their ``previous_start_date`` and ``end_date`` (the next edition's start).

    An edition is in force from ``start_date`` (inclusive) to ``end_date`` (exclusive). ``end_date``
    is null for an agency's latest edition.
    """
    agency_window = Window.partitionBy("agency").orderBy("start_date")
    adjacent_dates = {
        "previous_start_date": lag("start_date").over(agency_window),
        "end_date": lead("start_date").over(agency_window),
    }
    return timetable.select(*EDITION_KEY).distinct().withColumns(adjacent_dates)


def with_end_date(rows: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add the ``end_date`` of each row's edition, derived from ``stop_times``."""
    return rows.join(list_editions(stop_times).drop("previous_start_date"), EDITION_KEY)


def join_in_force(
    observations: DataFrame,
    versioned_df: DataFrame,
    keys: Sequence[str] = ("agency",),
    how: str = "inner",
) -> DataFrame:
    """Join each observation on ``keys`` to the ``versioned_df`` rows valid on its ``archive_date``.

    Each row is compared with every edition in ``versioned_df``, so use this for daily summaries or a timetable
    reduced to a few editions by :func:`filter_in_force`. Otherwise use :func:`join_edition`.
    """
    key_aliases = {key: f"dated_{key}" for key in keys}
    conditions = [
        *(f"{key} = {alias}" for key, alias in key_aliases.items()),
        edition_covers_day_expr(),
    ]
    joined = observations.join(
        versioned_df.withColumnsRenamed(key_aliases),
        expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop(*key_aliases.values(), "end_date")


def editions_by_day(observations: DataFrame, timetable: DataFrame) -> DataFrame:
    """Map each observed agency-day to its edition's ``start_date``, dropping days with no edition.

    If ``timetable`` has an ``end_date`` column, it may contain just a subset of the editions.
    """
    has_end_date = "end_date" in timetable.columns
    periods = (
        timetable.select(*EDITION_KEY, "end_date").distinct()
        if has_end_date
        else list_editions(timetable)
    )
    return join_in_force(
        observations.select(*AGENCY_DAY_KEY).distinct(), periods
    ).select(*AGENCY_DAY_KEY, "start_date")


def materialize_editions_by_day(
    arrivals: DataFrame, timetable: DataFrame, as_of: date | None
) -> DataFrame:
    """Materialize :func:`editions_by_day` for days before ``as_of`` so Spark knows its size and can broadcast it."""
    return materialize(
        editions_by_day(filter_date_range(arrivals, end=as_of), timetable)
    )


def join_edition(
    observations: DataFrame,
    timetable: DataFrame,
    editions: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join observations for the days in ``editions`` to each day's timetable edition on ``keys``.

    The edition is part of the join key and other editions are filtered out first, so the cost doesn't grow with
    the timetable's history. The key has enough cardinality to spread even the largest agency across the cluster.
    """
    return observations.join(editions, AGENCY_DAY_KEY).join(
        filter_by_editions(timetable, editions), [*EDITION_KEY, *keys], how
    )


def filter_by_editions(timetable: DataFrame, editions: DataFrame) -> DataFrame:
    """Filter the timetable to the given editions. Spark pushes this down through aggregates, but not windows."""
    return timetable.join(editions, EDITION_KEY, "left_semi")


def filter_in_force(versioned_df: DataFrame, days: Sequence[date | str]) -> DataFrame:
    """Keep rows whose validity period overlaps the date range spanned by ``days``."""
    min_date, max_date = (lit(day).cast("date") for day in (min(days), max(days)))
    return versioned_df.filter(
        (col("start_date") <= max_date)
        & (isnull("end_date") | (col("end_date") > min_date))
    )


def filter_date_range(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows with ``start <= archive_date < end``. ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(col("archive_date") >= start)
    if end is not None:
        df = df.filter(col("archive_date") < end)
    return df

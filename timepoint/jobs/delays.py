"""Jobs that write the delay tables. Each returns the written table as a DataFrame."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from timepoint import tables
from timepoint.analytics.diagnostics import stale_edition_days
from timepoint.functions.clock import today
from timepoint.keys import AGENCY_DAY_KEY
from timepoint.operators.cleaning import DELAY_LIMIT, clean_delays
from timepoint.operators.delays import (
    count_null_delays,
    filter_delays_by_trips,
    delays_for_editions,
    stop_delays,
    trips_serving_stop,
)
from timepoint.operators.editions import editions_by_day, filter_date_range
from timepoint.operators.sections import section_delays
from timepoint.operators.visits import derive_visits
from timepoint.sources.scratch import materialize
from timepoint.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def write_delays(
    arrivals: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the delay table for the days before ``as_of`` (default: today in Tokyo)."""
    delays_table = warehouse[tables.DELAYS]
    delays_table.replace(stop_delays(arrivals, stop_times, as_of or today()))
    delays = delays_table.read()
    logger.info("%d rows have no delay", count_null_delays(delays))
    return delays


def write_section_delays(
    arrivals: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the section-delay table for the days before ``as_of``."""
    section_delays_table = warehouse[tables.SECTION_DELAYS]
    section_delays_table.replace(
        section_delays(arrivals, stop_times, as_of or today()), clustered=True
    )
    return section_delays_table.read()


def write_visits(
    arrivals: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the visit table for the days before ``as_of``."""
    visits_table = warehouse[tables.VISITS]
    visits_table.replace(derive_visits(arrivals, stop_times, as_of or today()))
    return visits_table.read()


def write_clean_delays(
    warehouse: Warehouse, limit: int = DELAY_LIMIT, in_place: bool = False
) -> DataFrame:
    """Write cleaned delays to a separate table, or overwrite the delay table if ``in_place`` is set.

    A delay table that was cleaned in place records the limit in its stamp and is not cleaned again
    until it has been rebuilt. Passing a different limit before then raises ``ValueError``.
    """
    source_table = warehouse[tables.DELAYS]
    target_table = source_table if in_place else warehouse[tables.CLEAN_DELAYS]
    delays = warehouse.require(tables.DELAYS)
    row_count_before = delays.count()
    applied_limit = source_table.stamp()
    if applied_limit not in (None, limit):
        raise ValueError(
            f"the delays were cleaned in place with a limit of {applied_limit}; rebuild them first"
        )
    if applied_limit is None:
        target_table.replace(clean_delays(delays, limit), stamp=limit)
    elif not in_place:
        target_table.replace(delays, stamp=limit)
    cleaned = target_table.read()
    logger.info("%d rows before cleaning, %d after", row_count_before, cleaned.count())
    return cleaned


def repair_stale_days(
    arrivals: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> DataFrame:
    """Recompute delays against the previous timetable edition for days when a feed was still using it.

    All rows of each affected agency-day are overwritten. The result adds the ``start_date`` of the
    edition used for each row and a ``repaired`` flag. A rebuild or refresh reverts to the edition
    in effect on each day, so run this job after either one.
    """
    delays_table = warehouse[tables.DELAYS]
    null_count_before = count_null_delays(warehouse.require(tables.DELAYS))
    if delays_table.stamp() is not None:
        raise ValueError(
            "the delays were cleaned in place; rebuild them before repairing them"
        )
    past_arrivals = filter_date_range(arrivals, end=as_of or today())
    stale_days = (
        stale_edition_days(past_arrivals, stop_times)
        .filter("stale")
        .select(*AGENCY_DAY_KEY, "previous_start_date")
    )
    resolved_editions = materialize(
        editions_by_day(past_arrivals, stop_times)
        .join(stale_days, AGENCY_DAY_KEY, "left")
        .selectExpr(
            *AGENCY_DAY_KEY,
            "coalesce(previous_start_date, start_date) AS start_date",
            "previous_start_date IS NOT NULL AS repaired",
        )
    )
    days_to_repair = resolved_editions.filter("repaired")
    delays_table.replace_groups(
        delays_for_editions(past_arrivals, stop_times, days_to_repair),
        days_to_repair.select(*AGENCY_DAY_KEY),
    )
    delays = delays_table.read()
    logger.info(
        "%d rows had no delay before the repair, %d after",
        null_count_before,
        count_null_delays(delays),
    )
    return delays.join(resolved_editions, AGENCY_DAY_KEY, "left").fillna(
        {"repaired": False}
    )


def write_station_delays(
    delays: DataFrame,
    stop_times: DataFrame,
    warehouse: Warehouse,
    agency: str,
    stop_prefix: str,
) -> DataFrame:
    """Write the trips that serve a station and all their rows from ``delays`` (raw or cleaned)."""
    trips_table = warehouse[tables.STATION_TRIPS]
    station_delays_table = warehouse[tables.STATION_DELAYS]
    trips_table.replace(trips_serving_stop(stop_times, agency, stop_prefix))
    station_trips = trips_table.read()
    logger.info(
        "%d trips serve the station; see %s",
        station_trips.count(),
        tables.STATION_TRIPS.name,
    )
    station_delays_table.replace(
        filter_delays_by_trips(delays.filter(delays.agency == agency), station_trips)
    )
    return station_delays_table.read()

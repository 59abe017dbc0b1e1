"""Propose a timetable edition with achievable running times.

1. Estimate each section's expected time loss from the visits. Adding it in full would make half
   the runs early, so each trip is padded by the fraction that maximizes its on-time visits.
2. Padding shortens layovers and connections. Any downstream call that becomes infeasible is held
   for the minimum time needed, and the hold propagates through trips, vehicles and connections
   until slack absorbs it. These are difference constraints, solved as a shortest-path problem.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    first,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from timepoint import tables
from timepoint.analytics.service import (
    MIN_TRANSFER_SECONDS,
    planned_connections,
    with_interchanges,
)
from timepoint.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from timepoint.keys import AGENCY_DAY_KEY, EDITION_KEY, TRIP_KEY
from timepoint.models.section_losses import SectionLossModel
from timepoint.operators.editions import list_editions
from timepoint.operators.graph.reach import earliest_reach
from timepoint.operators.ordering import first_per_group, nulls_last
from timepoint.operators.sizing import deal_by
from timepoint.operators.stops import with_stations
from timepoint.operators.unions import union_all
from timepoint.operators.visits import (
    EARLY_THRESHOLD_SECONDS,
    LATE_THRESHOLD_SECONDS,
    with_routes,
)
from timepoint.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Minimum layover after retiming. Layovers that are already shorter are not reduced further.
MIN_LAYOVER = SECONDS_PER_MINUTE

_CALL_KEY = [*TRIP_KEY, "stop_sequence"]
_PADDING_SHARES = [0.0, 0.2, 0.35, 0.5, 0.65, 0.8, 1.0]


def propose_timetable(
    visits: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    start_date: date,
) -> DataFrame:
    """Build stop times for a new edition starting on ``start_date`` from materialized visits.

    The proposal has the deduplicated calls of each agency's latest edition before that date, recorded
    in ``based_on``. ``shift_seconds`` is how much later a call is scheduled, and ``held_seconds`` is
    the part of that shift needed to preserve a layover or connection.
    """
    prior_stop_times = stop_times.filter(col("start_date") < start_date)
    latest_editions = list_editions(prior_stop_times).filter("end_date IS NULL")
    dedup_order = nulls_last(
        "arrival_time", "stop_id", "departure_time", "stop_headsign"
    )
    calls = first_per_group(
        prior_stop_times.dropna(subset=_CALL_KEY), _CALL_KEY, dedup_order
    )
    loss_model = SectionLossModel(
        deal_by(visits, ["agency", "trip_id"], visits.count())
    )
    timed = materialize(loss_model.along_trips(_with_monotonic_times(calls)))
    draft = _pad_schedule(
        timed.join(latest_editions, EDITION_KEY, "left_semi"),
        _select_padding_shares(visits, timed),
    )
    draft = materialize(with_stations(with_routes(draft, trips), stops))

    constraints = materialize(
        _build_constraint_edges(draft, _trip_day_types(visits, trips))
    )
    initial_holds = draft.selectExpr("agency", "node", "0 AS time")
    retimed = draft.join(
        earliest_reach(constraints, initial_holds, ["agency"]), ["agency", "node"]
    )
    dwell_sql = "greatest(departure_time - arrival_time, 0)"
    retimed = retimed.withColumns(
        {
            "arrival_time": expr("INT(draft_seconds - time)"),
            "departure_time": expr(f"INT(draft_seconds - time + {dwell_sql})"),
            "shift_seconds": expr("draft_seconds - time - arrival_time"),
            "held_seconds": -col("time"),
        }
    )
    untimed = calls.filter("arrival_time IS NULL").drop("departure_time")
    proposal = union_all(
        [retimed, untimed.join(latest_editions, EDITION_KEY, "left_semi")]
    )
    new_edition = proposal.withColumns(
        {"based_on": col("start_date"), "start_date": lit(start_date)}
    )
    return new_edition.select(
        *tables.STOP_TIMES.columns, "based_on", "shift_seconds", "held_seconds"
    )


def on_time_shares(
    visits: DataFrame, proposal: DataFrame
) -> tuple[float | None, float | None]:
    """Return the share of on-time visits under the base edition and under the proposal.

    Assumes actual arrival times are unchanged, although in practice early vehicles would wait.
    """
    shifts = proposal.selectExpr(
        "agency", "based_on AS start_date", "trip_id", "stop_sequence", "shift_seconds"
    )
    share_template = (
        f"avg(INT({{}} BETWEEN {EARLY_THRESHOLD_SECONDS} AND {LATE_THRESHOLD_SECONDS}))"
    )
    joined = _join_call_delays(visits, shifts)
    shares = joined.selectExpr(
        share_template.format("delay"), share_template.format("delay - shift_seconds")
    ).first()
    logger.info("share of visits on time: %s as scheduled, %s as proposed", *shares)
    return tuple(shares)


def _join_call_delays(visits: DataFrame, calls: DataFrame) -> DataFrame:
    """Join calls to each visit's ``delay``. Delays are shuffled as arrays with at most one element per day."""
    delays = visits.groupBy(*_CALL_KEY).agg(collect_list("delay").alias("delays"))
    return (
        delays.join(calls, _CALL_KEY)
        .withColumn("delay", explode("delays"))
        .drop("delays")
    )


def _with_monotonic_times(calls: DataFrame) -> DataFrame:
    """Return the timed calls with non-decreasing ``planned_seconds``, corrected for midnight rollover."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("stop_sequence")
    arrival = col("arrival_time").cast("long")
    is_rollover = first(arrival).over(trip_window) - arrival > SECONDS_PER_DAY // 2
    return (
        calls.filter("arrival_time IS NOT NULL")
        .withColumn(
            "planned_seconds",
            when(is_rollover, arrival + SECONDS_PER_DAY).otherwise(arrival),
        )
        .withColumn("planned_seconds", F.max("planned_seconds").over(trip_window))
    )


def _select_padding_shares(visits: DataFrame, calls: DataFrame) -> DataFrame:
    """Select the smallest ``share`` of the expected loss that maximizes each trip's on-time visits."""
    scores_sql = ", ".join(
        f"count_if(delay - {share}D * expected_loss BETWEEN {EARLY_THRESHOLD_SECONDS} AND {LATE_THRESHOLD_SECONDS})"
        for share in _PADDING_SHARES
    )
    best_index = array_position("scores", array_max("scores")).cast("int")
    return (
        _join_call_delays(visits, calls.select(*_CALL_KEY, "expected_loss"))
        .groupBy("agency", "trip_id")
        .agg(expr(f"array({scores_sql}) AS scores"))
        .select(
            "agency",
            "trip_id",
            element_at(lit(_PADDING_SHARES), best_index).alias("share"),
        )
    )


def _pad_schedule(calls: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``draft_seconds``, the padded time before holds, and a graph ``node`` ID to each call."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("stop_sequence")
    padded_seconds = expr(
        "planned_seconds + BIGINT(round(coalesce(share, 0) * expected_loss))"
    )
    return calls.join(shares, ["agency", "trip_id"], "left").withColumns(
        {
            "draft_seconds": F.max(padded_seconds).over(trip_window),
            "node": concat_ws(":", "stop_sequence", "trip_id"),
        }
    )


def _trip_day_types(visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Map trips to the day types they run on. A ``day_kind`` is a set of services observed on the same day."""
    services = trips.select(*TRIP_KEY, "service_id").distinct()
    day_types = (
        visits.select(*TRIP_KEY, "archive_date")
        .distinct()
        .join(services, TRIP_KEY)
        .groupBy(*AGENCY_DAY_KEY)
        .agg(sort_array(collect_set("service_id")).alias("services"))
        .selectExpr(
            "agency",
            "xxhash64(services) AS day_kind",
            "explode(services) AS service_id",
        )
        .distinct()
    )
    return (
        services.join(day_types, ["agency", "service_id"])
        .select(*TRIP_KEY, "day_kind")
        .distinct()
    )


def _build_constraint_edges(draft: DataFrame, day_types: DataFrame) -> DataFrame:
    """Build the edges that propagate holds. Each subtracts its slack in ``seconds``, which may be negative.

    Every edge points forward in the original timetable, so the graph is acyclic. A vehicle's trips on one
    route share a ``strand``, so a hold propagates through all their layovers in a single search pass.
    """
    strand_id = expr(
        "xxhash64(route_id, IF(route_id IS NULL OR block_id IS NULL, trip_id, block_id))"
    )
    draft = draft.withColumn("strand", strand_id)
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("stop_sequence")
    trip_edges = draft.select(
        "agency",
        lag("node").over(trip_window).alias("source"),
        col("node").alias("target"),
        lit(0).alias("seconds"),
        "strand",
    )
    day_type_key = ["agency", "day_kind"]
    calls = with_interchanges(draft).join(day_types, TRIP_KEY)
    connection_edges = planned_connections(
        calls, day_type_key, ["node", "strand", "draft_seconds"]
    ).selectExpr(
        "agency",
        "feeder.node AS source",
        "onward.node AS target",
        f"onward.draft_seconds - feeder.draft_seconds - {MIN_TRANSFER_SECONDS} AS seconds",
        "onward.strand",
    )
    call_struct = struct(
        "stop_sequence", "planned_seconds", "draft_seconds", "node", "strand"
    )
    block_window = Window.partitionBy(*day_type_key, "block_id").orderBy(
        "start.planned_seconds", "trip_id"
    )
    min_layover_sql = (
        f"least(start.planned_seconds - freed.planned_seconds, {MIN_LAYOVER})"
    )
    layover_edges = (
        calls.filter("block_id IS NOT NULL")
        .groupBy(*day_type_key, "block_id", "trip_id")
        .agg(F.min(call_struct).alias("start"), F.max(call_struct).alias("finish"))
        .withColumn("freed", lag("finish").over(block_window))
        .filter("start.planned_seconds >= freed.planned_seconds")
        .selectExpr(
            "agency",
            "freed.node AS source",
            "start.node AS target",
            f"start.draft_seconds - freed.draft_seconds - {min_layover_sql} AS seconds",
            "start.strand",
        )
    )
    edges = union_all(
        [trip_edges.dropna(), union_all([connection_edges, layover_edges]).distinct()]
    )
    return edges.withColumn("departs", lit(None).cast("long"))

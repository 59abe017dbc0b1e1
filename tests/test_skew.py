"""Data skew tests: with one hot key, results stay complete and no step is quadratic in the key's row count."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from tests.support.builders import at, entity, create_df, snapshot_json, snapshot_path
from tests.support.compare import assert_same_rows, collect_rows
from timepoint import tables
from timepoint.analytics.places import match_stops
from timepoint.analytics.service import missed_transfers
from timepoint.operators.realtime import accepted_predictions, classify_entities
from timepoint.operators.sections import hops, section_delays
from timepoint.operators.visits import observed_visits, planned_visits
from timepoint.sources.scratch import materialize
from timepoint.sources.snapshots import read_snapshots
from timepoint.sources.timetable_files import STOP_FILES, read_records

DAY = date(2024, 4, 1)
HOT_KEY_SIZE = 90_000


def test_heavily_duplicated_arrival(spark):
    calls = [("A", DAY, "T", n, f"S{n}", n * 60, n * 60) for n in (1, 2)]
    stop_times = create_df(spark, tables.STOP_TIMES, calls)
    unique_arrivals = create_df(
        spark, tables.ARRIVALS, [("A", DAY, "T", n, at(DAY, n * 70)) for n in (1, 2)]
    )
    copies = explode(
        sequence(lit(1), expr(f"IF(stop_sequence = 1, {HOT_KEY_SIZE}, 1)"))
    )
    arrivals = unique_arrivals.withColumn("copy", copies).drop("copy")

    sections = (
        section_delays(arrivals, stop_times, None)
        .groupBy("o_id", "d_id", "delay")
        .count()
    )
    assert_same_rows(
        sections, [("S1", "S1", None, HOT_KEY_SIZE - 1), ("S1", "S2", 10, 1)]
    )
    visits = observed_visits(arrivals, planned_visits(stop_times), None)
    assert_same_rows(hops(visits).select("delay"), [(10,)])


def test_missed_transfers_with_all_trips_at_one_station_within_an_hour(spark):
    visits = spark.range(3 * HOT_KEY_SIZE).selectExpr(
        "'A' AS agency",
        f"DATE'{DAY}' AS archive_date",
        "STRING(id DIV 3) AS trip_id",
        "INT(id % 3) AS stop_sequence",
        "IF(id DIV 3 % 2 = 0, 'earlier', 'later') AS route_id",
        "IF(id % 3 = 1, 'hub', STRING(id)) AS station_id",
        "id % 3 = 1 AS interchange",
        "30000 + id DIV 3 % 2 * 600 AS planned_seconds",
        "30000 + id DIV 3 % 2 * 600 AS actual_seconds",
    )
    assert_same_rows(
        missed_transfers(visits),
        [("A", "hub", "earlier", "later", HOT_KEY_SIZE // 2, 0)],
    )


def test_dense_clusters_of_same_name_stops_beyond_match_radius_stay_separate(spark):
    # Two lines of 40 metres each, end to end with 101 metres between them.
    stops = spark.range(HOT_KEY_SIZE).selectExpr(
        "'A' AS agency",
        f"DATE'{DAY}' AS start_date",
        "STRING(id) AS stop_id",
        "'Bus stop' AS stop_name",
        f"35 + (id % 2 * 141 + 40 * id / {HOT_KEY_SIZE}) / 111195 AS stop_lat",
        "139D AS stop_lon",
        "STRING(NULL) AS parent_station",
    )
    places = match_stops(stops).groupBy("place_stop_id", "place_size").count()
    assert_same_rows(
        places,
        [(min_stop_id, HOT_KEY_SIZE // 2, HOT_KEY_SIZE // 2) for min_stop_id in "01"],
    )


def test_large_timetable_file_is_parsed_by_multiple_tasks(spark):
    num_lines = 1_000_000
    files = create_df(
        spark,
        tables.TIMETABLE_FILES,
        [(f"s/gtfs/A/{DAY}/stops.txt", "stop_id\n" + "S\n" * num_lines)],
    )
    partition_sizes = collect_rows(
        read_records(files, STOP_FILES).groupBy(spark_partition_id()).count()
    )
    assert (
        len(partition_sizes) > 1
        and sum(count for _, count in partition_sizes) == num_lines
    )


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that partitions data as it would at scale: no auto-broadcast joins or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


def generate_snapshots(session, num_feeds, num_polls, trip_ids):
    text = snapshot_json(*(entity(trip_id, (1, at(DAY, 0))) for trip_id in trip_ids))
    paths = (
        snapshot_path("A", DAY, f"{n:03}", f"TripUpdate{feed}")
        for feed in range(num_feeds)
        for n in range(num_polls)
    )
    gaps = [
        (snapshot_path("A", DAY, "end", f"TripUpdate{feed}"), None, None, "{}")
        for feed in range(num_feeds)
    ]
    files = create_df(
        session,
        tables.FEED_SNAPSHOTS,
        [*gaps, *((path, None, None, text) for path in paths)],
    )
    return materialize(read_snapshots(files))


def partition_row_counts(rows):
    return [
        count for _, count in collect_rows(rows.groupBy(spark_partition_id()).count())
    ]


def test_large_feed_is_distributed_across_partitions(cluster):
    partition_sizes = partition_row_counts(
        accepted_predictions(generate_snapshots(cluster, 1, 60, map(str, range(500))))
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


@pytest.mark.parametrize("trip_id, accepted", [(None, 0), ("unknown", 60)])
def test_null_and_placeholder_trip_ids_do_not_skew_partitions(
    cluster, trip_id, accepted
):
    classified = classify_entities(generate_snapshots(cluster, 1, 60, [trip_id] * 500))
    partition_sizes = partition_row_counts(classified)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 3
    assert classified.filter("verdict = 'accepted'").count() == accepted


def test_two_feeds_with_identical_trip_ids(cluster):
    verdicts = (
        classify_entities(
            generate_snapshots(cluster, 2, 1, map(str, range(HOT_KEY_SIZE)))
        )
        .groupBy("verdict")
        .count()
    )
    assert_same_rows(
        verdicts, [("accepted", HOT_KEY_SIZE), ("after_gap", HOT_KEY_SIZE)]
    )

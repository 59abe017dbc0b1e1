"""Tests that warehouse writes are atomic and only touch the affected data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.builders import (
    at,
    days_of,
    list_active_files,
    create_df,
    write_table,
)
from tests.support.compare import assert_same_rows, explain_plan
from tests.support.failures import Stopped, FaultInjectingWarehouse
from timepoint.sources import scratch
from timepoint.sources import warehouse as storage
from timepoint.sources.dataset import Dataset
from timepoint.sources.location import HadoopPath
from timepoint.tables import ARRIVALS, BOOLEAN, STOP_TIMES

MON, TUE, WED = (date(2024, 4, day) for day in (1, 2, 3))


def arrival(agency, day, time_str="08:00"):
    return agency, day, "T", 1, at(day, time_str)


STORED_ARRIVALS = [
    arrival("A", MON),
    arrival("A", MON),
    arrival("A", TUE),
    arrival("B", TUE),
    arrival("A", WED),
]


@pytest.fixture
def arrivals(spark, warehouse):
    warehouse[ARRIVALS].replace(create_df(spark, ARRIVALS, STORED_ARRIVALS))
    return warehouse[ARRIVALS]


def agency_days_df(spark, *keys):
    return create_df(spark, "agency string, archive_date date", keys)


def test_unwritten_table_is_empty(warehouse):
    assert warehouse[ARRIVALS].read().schema == ARRIVALS.schema
    assert (
        warehouse[ARRIVALS].read().isEmpty()
        and warehouse[ARRIVALS].versions().isEmpty()
    )
    with pytest.raises(ValueError, match="no table arrivals"):
        warehouse.require(ARRIVALS)


def test_table_written_without_rows_has_no_versions(spark, warehouse):
    warehouse[ARRIVALS].replace(create_df(spark, ARRIVALS, []))
    assert (
        warehouse.require(ARRIVALS).isEmpty()
        and warehouse[ARRIVALS].versions().isEmpty()
    )


def test_replace_groups_overwrites_or_deletes_groups_and_preserves_other_partitions(
    spark, warehouse, arrivals
):
    files_before = list_active_files(arrivals)
    replacement = create_df(spark, ARRIVALS, [arrival("A", TUE, "09:00")])
    arrivals.replace_groups(replacement, agency_days_df(spark, ("A", TUE), ("A", WED)))

    assert_same_rows(
        arrivals.read(),
        [*STORED_ARRIVALS[:2], arrival("A", TUE, "09:00"), arrival("B", TUE)],
    )
    assert_same_rows(arrivals.versions().select("archive_date"), [(MON,), (TUE,)])
    assert files_before & list_active_files(arrivals) == {
        name for name in files_before if str(MON) in name
    }


def test_failure_before_commit_leaves_table_unchanged(spark, warehouse, arrivals):
    failing_warehouse = FaultInjectingWarehouse(
        warehouse, ARRIVALS, "_commit", lambda *args: None
    )
    with pytest.raises(Stopped):
        failing_warehouse[ARRIVALS].replace(
            arrivals.read().filter("agency = 'A'"), stamp=7
        )
    assert_same_rows(Dataset(spark, warehouse.root).arrivals, STORED_ARRIVALS)
    assert (arrivals.version(), arrivals.stamp()) == (1, None)

    arrivals.replace(arrivals.read().filter("agency = 'A'"), stamp=7)
    assert_same_rows(arrivals.read(), [row for row in STORED_ARRIVALS if row[0] == "A"])
    assert (arrivals.version(), arrivals.stamp()) == (2, 7)


def test_readers_have_snapshot_isolation_during_concurrent_writes(
    spark, warehouse, arrivals
):
    def write_versions():
        for version in range(2, 6):
            arrivals.replace_partitions(
                create_df(
                    spark, ARRIVALS, [(*row[:3], version) for row in STORED_ARRIVALS]
                )
            )

    initial_df = arrivals.read()
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(write_versions)
        while not write_future.done():
            ((_, row_count),) = (
                warehouse.require(ARRIVALS).groupBy("stop_sequence").count().collect()
            )
            assert row_count == len(STORED_ARRIVALS)
    write_future.result()
    assert_same_rows(initial_df, STORED_ARRIVALS)
    assert_same_rows(
        arrivals.read(version=3).select("stop_sequence").distinct(), [(3,)]
    )


def test_commit_uses_single_rename_regardless_of_file_count(
    spark, arrivals, monkeypatch
):
    move_to, moved = HadoopPath.move_to, []
    monkeypatch.setattr(
        HadoopPath,
        "move_to",
        lambda src, dst: moved.append(dst.path) or move_to(src, dst),
    )
    arrivals.replace_partitions(
        create_df(
            spark, ARRIVALS, [arrival("A", date(2024, 4, day)) for day in range(1, 31)]
        )
    )
    assert len(list_active_files(arrivals)) == 30 and [
        Path(path).name for path in moved
    ] == ["0000000002.json"]


def changes(spark, *rows):
    return create_df(spark, ARRIVALS.variant("changes", withdrawn=BOOLEAN), rows)


def test_merge_upserts_or_deletes_only_given_keys(spark, warehouse, arrivals):
    arrivals.merge(
        changes(
            spark,
            arrival("A", MON, "09:00"),
            (*arrival("A", WED), True),
            arrival(None, MON),
        ),
        stamp=4,
    )
    arrivals.merge(changes(spark, arrival(None, MON, "07:00")), stamp=5)
    arrivals.append(create_df(spark, ARRIVALS, [arrival("A", MON)]))

    monday_rows = [
        arrival("A", MON, "09:00"),
        arrival(None, MON, "07:00"),
        arrival("A", MON),
    ]
    assert_same_rows(arrivals.read(), [*monday_rows, *STORED_ARRIVALS[2:4]])
    assert_same_rows(arrivals.keys_merged(5), [(None, MON, "T", 1)])
    assert arrivals.partitions() == [str(MON), str(TUE)] and arrivals.stamp() == 5
    assert "Join" not in explain_plan(arrivals.read([TUE]))


def test_compaction_combines_small_deltas_and_merges_large_deltas_into_base(
    spark, warehouse, monkeypatch
):
    def build_day_df(hour):
        df = spark.range(50_000).selectExpr(
            "'A'", f"DATE'{MON}'", "'T'", "INT(id)", f"'{MON} {hour}:00'", "false"
        )
        return df.toDF(*ARRIVALS.columns, "withdrawn")

    monkeypatch.setattr(storage, "MOST_LAYERS", 2)
    arrivals = warehouse[ARRIVALS]
    arrivals.replace(build_day_df(8))
    base_files = list_active_files(arrivals)
    arrivals.merge(changes(spark, ("A", MON, "T", 0, None, True)))
    assert not arrivals.fold_deltas()
    arrivals.merge(changes(spark, arrival("A", MON, "09:00")))
    assert (
        arrivals.fold_deltas()
        and len(arrivals.usage(MON)) == 2
        and base_files < list_active_files(arrivals)
    )
    assert_same_rows(
        arrivals.read().filter("stop_sequence < 2"), [arrival("A", MON, "09:00")]
    )

    arrivals.merge(build_day_df(10).filter("stop_sequence > 0"))
    assert arrivals.fold_deltas() and len(arrivals.usage(MON)) == 1
    assert_same_rows(
        arrivals.read().groupBy("actual_arrival_time").count(),
        [(at(MON, "10:00"), 49_999)],
    )


def test_plain_parquet_table_is_read_in_place_and_copied_on_first_write(
    spark, warehouse
):
    write_table(Path(warehouse.root), ARRIVALS, STORED_ARRIVALS)
    arrivals = warehouse[ARRIVALS]
    assert_same_rows(arrivals.read([WED]), STORED_ARRIVALS[4:])
    assert (
        arrivals.partitions() == [str(MON), str(TUE), str(WED)]
        and arrivals.versions().count() == 3
    )

    arrivals.replace_partitions(create_df(spark, ARRIVALS, []), [MON])
    assert_same_rows(arrivals.read(), STORED_ARRIVALS[2:])
    assert_same_rows(
        spark.read.parquet(ARRIVALS.path_in(warehouse.root)), STORED_ARRIVALS
    )


def test_job_failure_during_write_leaves_table_unchanged(warehouse, arrivals):
    with pytest.raises(Exception, match="stopped"):
        arrivals.replace(
            arrivals.read().filter("assert_true(agency = 'A', 'stopped') IS NULL")
        )
    assert_same_rows(warehouse[ARRIVALS].read(), STORED_ARRIVALS)


def test_edge_case_agency_names_get_distinct_partitions(spark, warehouse):
    agencies = ["a", "A", "a ", "", "007", "x/y=z", "交通"]
    stop_times = warehouse[STOP_TIMES]
    stop_times.replace(
        create_df(spark, STOP_TIMES, [(agency, MON, "old") for agency in agencies])
    )
    files_before = list_active_files(stop_times)
    stop_times.replace_partitions(create_df(spark, STOP_TIMES, [("a", MON, "new")]))

    expected = [(agency, "new" if agency == "a" else "old") for agency in agencies]
    assert_same_rows(stop_times.read().select("agency", "trip_id"), expected)
    assert len(files_before - list_active_files(stop_times)) == 1


def test_scratch_dir_is_created_in_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.ScratchDir(spark) as scratch_dir:
        assert scratch_dir.hold(spark.range(3)).count() == 3
        assert Path(scratch_dir.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert (
        not Path(scratch_dir.path).exists() and Path(scratch_dir.path).parent.exists()
    )


def test_rolling_checkpoint_keeps_only_latest_result(spark):
    def double_ids(rows):
        intermediate_df = scratch.materialize(rows.selectExpr("2 * id AS id"))
        intermediate_files.extend([*rows.inputFiles(), *intermediate_df.inputFiles()])
        return intermediate_df

    checkpoint = scratch.RollingCheckpoint(spark.range(1, 3))
    intermediate_files = []
    for _ in range(2):
        checkpoint.advance(double_ids)
    assert_same_rows(checkpoint.rows, [(4,), (8,)])
    assert intermediate_files and not any(
        HadoopPath(spark, file).exists() for file in intermediate_files
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

"""Boundary value tests for column expressions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests.support import by_hand
from tests.support.builders import create_df
from tests.support.compare import collect_rows
from timepoint.functions import clock, geo, paths, text
from timepoint.functions.warping import dtw_distances


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            clock.clock_seconds,
            {"8:05:00": 29100, " 25:10:00 ": 90600, "00:00:00": 0, "99:59:59": 359999}
            | dict.fromkeys(
                ["", "8:05", "8:60:00", "100:00:00", "８:05:00", "8:05:00\n", None]
            ),
        ),
        (
            text.whole_number,
            {"007": 7, " 999999999 ": 999999999}
            | dict.fromkeys(["1234567890", "-1", "+1", "1.0", "１", "\t1", ""]),
        ),
        (
            text.decimal_number,
            {"35.5": 35.5, " -1e2 ": -100.0, "+.5": 0.5, "7.": 7.0}
            | dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "0x10", ".", "3,5"]),
        ),
        (
            paths.iso_day,
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(
                ["2023-02-29", "2024-3-1", "2024-03-01_old", "0000-01-01", "latest"]
            ),
        ),
        (
            paths.archive_day,
            {"a/b/zip/2024年04月01日.tar.gz": date(2024, 4, 1)}
            | dict.fromkeys(
                [
                    "a/zip/2024年04月31日.tar.gz",
                    "a/unzip/2024年04月01日.tar.gz",
                    "a/zip/x",
                ]
            ),
        ),
        (
            paths.snapshot_day,
            {"data/a/TripUpdate_1/2024年04月01日/_x.json": date(2024, 4, 1)}
            | dict.fromkeys(
                f"data/a/{suffix}"
                for suffix in [
                    "tripupdate/2024年04月01日/x.json",
                    "TripUpdate/2024年04月01日/.x.json",
                    "TripUpdate/2024年04月01日/x.json.tmp",
                    "b/TripUpdate/2024年04月01日/x.json",
                ]
            ),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_return_null_for_invalid_input(spark, function, cases):
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_day_labels_round_trip(spark):
    days = [date(2024, 1, 9), date(1999, 12, 31)]
    assert (
        apply_column_function(
            spark,
            lambda day: paths.parse_date_label(paths.day_label(day)),
            days,
            "date",
        )
        == days
    )


@pytest.mark.parametrize(
    "zone, local",
    [
        ("Asia/Tokyo", datetime(2024, 3, 10, 2, 30)),
        ("Europe/Paris", datetime(2024, 3, 9, 18, 30)),
    ],
)
def test_epoch_to_local_time_uses_given_time_zone(spark, zone, local):
    assert apply_column_function(
        spark,
        lambda epoch: clock.epoch_to_local_time(epoch, zone),
        [1710005400],
        "long",
    ) == [local]


def test_time_arithmetic_ignores_session_dst_gap(spark):
    day = date(2024, 3, 10)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    result_df = create_df(
        spark, "day date, time timestamp_ntz", [(day, dst_gap_time)]
    ).select(
        clock.add_seconds("day", lit(9000)),
        clock.seconds_since_midnight("day", "time"),
        clock.seconds_between("time", clock.add_seconds("time", lit(7200))),
    )
    assert collect_rows(result_df) == [(dst_gap_time, 9000, 7200)]


FIELD_STRATEGY = st.tuples(st.text(',"x 駅\\', max_size=5), st.booleans())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(FIELD_STRATEGY, min_size=1, max_size=6), min_size=10, max_size=30)
)
def test_csv_fields_round_trip(spark, records):
    def format_field(value, force_quotes):
        needs_quotes = force_quotes or "," in value or '"' in value
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    lines = [",".join(format_field(*field) for field in record) for record in records]
    parsed = apply_column_function(
        spark,
        lambda line: transform(text.split_csv_fields(line), text.field_value),
        lines,
    )
    assert parsed == [[value or None for value, _ in record] for record in records]


def test_long_quoted_field_is_not_truncated(spark):
    line = 'a,"' + 'x,""' * 200_000 + '",b'
    (fields,) = apply_column_function(
        spark, lambda v: transform(text.split_csv_fields(v), text.field_value), [line]
    )
    assert fields == ["a", 'x,"' * 200_000, "b"]


def test_great_circle_distance(spark):
    pairs = [
        (35.0, 139.0, 35.0, 139.0),
        (35.6, 139.7, 34.7, 135.5),
        (0.0, 179.9, 0.0, -179.9),
    ]
    df = create_df(spark, "a double, b double, c double, d double", pairs)
    distances = [
        metres for (metres,) in collect_rows(df.select(geo.haversine_distance(*"abcd")))
    ]
    assert distances == pytest.approx([by_hand.metres(*pair) for pair in pairs])


def test_dtw_distances_support_curves_of_different_lengths(spark):
    curves = [
        [5.0],
        [0.0, 9.0, 0.0, 0.0],
        [0.0, 0.0, 9.0, 0.0],
        [3.0, -1.5],
        list(map(float, range(24))),
    ]
    distances = apply_column_function(
        spark, lambda curve: dtw_distances(curve, curves), curves, "array<double>"
    )
    assert distances == [
        [by_hand.dtw_distance(left, right) for right in curves] for left in curves
    ]

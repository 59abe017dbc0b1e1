"""Tests for joining observed hops to scheduled sections."""

from datetime import date

from tests.support.builders import at, create_df
from tests.support.compare import assert_same_rows
from timepoint import tables
from timepoint.operators.sections import section_delays

DAY = date(2024, 4, 1)


def test_section_delay_is_null_when_either_stop_id_is_null(spark):
    stop_times = [
        ("A", DAY, "T", n, stop, n * 60, n * 60)
        for n, stop in enumerate(["S0", None, "S2", "S3"])
    ]
    arrivals_df = create_df(
        spark, tables.ARRIVALS, [("A", DAY, "T", n, at(DAY, n * 70)) for n in range(4)]
    )
    delays_df = section_delays(
        arrivals_df, create_df(spark, tables.STOP_TIMES, stop_times), None
    ).select("o_id", "d_id", "delay")
    assert_same_rows(
        delays_df, [("S0", None, None), (None, "S2", None), ("S2", "S3", 10)]
    )

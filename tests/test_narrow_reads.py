"""Tests that key-filtered reads merge deltas only for the selected keys."""

from datetime import date

from tests.support.builders import at, create_df
from tests.support.compare import assert_same_rows, explain_plan
from timepoint.tables import ARRIVALS, BOOLEAN

DAY = date(2024, 4, 1)


def test_key_filter_is_pushed_down_to_base_and_deltas_before_merge(spark, warehouse):
    def build_row(trip_id, stop_sequence, arrival_seconds):
        return "A", DAY, trip_id, stop_sequence, at(DAY, arrival_seconds)

    table = warehouse[ARRIVALS]
    delta_spec = ARRIVALS.variant("delta", withdrawn=BOOLEAN)
    table.replace(
        create_df(
            spark,
            ARRIVALS,
            [build_row(trip_id, n, 0) for trip_id in "TU" for n in range(4)],
        )
    )
    table.merge(
        create_df(
            spark,
            delta_spec,
            [build_row("T", 1, 1), build_row("T", 2, 1), build_row("U", 1, 1)],
        )
    )
    table.merge(
        create_df(
            spark,
            delta_spec,
            [build_row("T", 2, 2), (*build_row("T", 3, 0), True), build_row("U", 2, 2)],
        )
    )
    filtered_df = table.read(narrow=lambda df: df.filter("trip_id = 'T'"))
    filters = [
        line for line in explain_plan(filtered_df).splitlines() if "- Filter" in line
    ]
    assert len(filters) == 2 and all("= T)" in line for line in filters)
    assert_same_rows(filtered_df, [build_row("T", n, n) for n in range(3)])

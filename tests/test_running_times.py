"""Tests that ride durations are aggregated into lists by stop pair without data loss."""

from collections import Counter
from itertools import combinations

import pyarrow as pa

from timepoint.analytics.running_times import (
    MAX_RIDES_PER_BATCH,
    _collect_ride_durations,
)


def test_ride_durations_are_aggregated_by_stop_pair_across_runs():
    visits = [(n % 30, 60 * n, 70 * n - 200 * (n % 7 == 0)) for n in range(40)]
    num_runs = MAX_RIDES_PER_BATCH // 500
    columns = [[list(values)] * num_runs + [[5]] for values in zip(*visits)]
    batch = pa.record_batch(columns, ["stop_no", "planned_seconds", "actual_seconds"])
    rides = [
        (o, d) for o, d in combinations(visits, 2) if o[0] != d[0] and o[2] <= d[2]
    ]

    result_rows = pa.Table.from_batches(
        _collect_ride_durations([batch, batch[num_runs:], batch[:0]])
    ).to_pylist()
    actual = Counter(
        (row["o_no"], row["d_no"], seconds)
        for row in result_rows
        for seconds in row["durations"]
    )
    assert actual == Counter([(o[0], d[0], d[2] - o[2]) for o, d in rides] * num_runs)
    assert sum(row["scheduled"] for row in result_rows) == num_runs * sum(
        d[1] - o[1] for o, d in rides
    )
    assert len(result_rows) <= 2 * len(rides)

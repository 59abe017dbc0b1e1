"""Tests for which of a run's entities the state update function accepts."""

from datetime import date
from unittest.mock import Mock

import pandas as pd

from timepoint.streaming.trip_state import _update_trip_state

RUN_KEY = "A", date(2024, 4, 1), "T"


def test_emits_only_consecutive_snapshots():
    rows = [
        (5, 1, "repeated", 9),
        (7, 0, "after a gap", 9),
        (4, 0, "a", 9),
        (5, 0, "b", 9),
        (3, 0, "old", 9),
    ]
    entities = pd.DataFrame(
        rows, columns=["snapshot_no", "entity_pos", "stop_updates", "heard_ms"]
    )
    state = Mock(hasTimedOut=False, exists=True, get=(3,))
    (accepted,) = _update_trip_state(RUN_KEY, iter([entities[:2], entities[2:]]), state)
    assert list(accepted.itertuples(index=False)) == [
        (*RUN_KEY, 4, "a"),
        (*RUN_KEY, 5, "b"),
    ]
    state.update.assert_called_once_with((5,))
    assert not list(
        _update_trip_state(
            RUN_KEY, iter([entities]), Mock(hasTimedOut=False, exists=True, get=(1,))
        )
    )

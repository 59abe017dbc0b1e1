"""Stateful streaming of accepted predictions, for collectors that deliver numbered polls in order.

When snapshots cannot arrive late, the only state needed per trip is the last snapshot in which it
was accepted. A batch's cost then depends only on its own rows, which suits short trigger
intervals. If snapshots can arrive late, use :mod:`timepoint.streaming.tracking`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, from_json, to_json, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from timepoint import tables
from timepoint.functions.clock import SECONDS_PER_DAY, DEFAULT_ZONE, epoch_to_local_time
from timepoint.functions.shipping import register_module_by_value
from timepoint.keys import RUN_KEY
from timepoint.operators.realtime import explode_entities, valid_stop_updates
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming.batches import build_stream_writer

register_module_by_value(__name__)

_ACCEPTED_SCHEMA = "agency string, archive_date date, trip_id string, snapshot_no long, stop_updates string"


def log_predictions(
    snapshots: DataFrame,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Append the output of :func:`stream_accepted_predictions` to its table with exactly-once semantics."""
    table = tables.ACCEPTED_PREDICTIONS
    writer = build_stream_writer(
        stream_accepted_predictions(snapshots, zone), warehouse, table, every
    )
    return writer.start(
        table.path_in(warehouse.root), "parquet", partitionBy=table.partitioning.column
    )


def stream_accepted_predictions(
    snapshots: DataFrame,
    zone: str = DEFAULT_ZONE,
    forget_after: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Return a stream of accepted predictions from a stream of snapshots with ``snapshot_no``.

    Each prediction is emitted once. A visit's latest prediction by ``snapshot_no`` and ``stop_pos``
    is its actual arrival so far. A run's state expires after ``forget_after`` seconds of
    inactivity. Expiry uses batch processing time rather than timestamps in the data, so the
    watermark never drops a row, however far its agency lags behind the others.
    """
    entities = explode_entities(snapshots).where("fault IS NULL")
    # Stop updates pass through Python unchanged, and JSON is much cheaper to serialize than nested arrays.
    trip_updates = entities.select(
        *RUN_KEY,
        "snapshot_no",
        "entity_pos",
        to_json("stop_updates").alias("stop_updates"),
        current_timestamp().alias("heard_at"),
        unix_millis(current_timestamp()).alias("heard_ms"),
    )
    accepted = (
        trip_updates.withWatermark("heard_at", f"{forget_after} seconds")
        .groupBy(*RUN_KEY)
        .applyInPandasWithState(
            _update_trip_state,
            _ACCEPTED_SCHEMA,
            "last_accepted long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn(
            "stop_updates",
            from_json("stop_updates", entities.schema["stop_updates"].dataType),
        )
    )
    return valid_stop_updates(accepted).select(
        *RUN_KEY,
        "stop_sequence",
        "snapshot_no",
        "stop_pos",
        epoch_to_local_time("epoch", zone).alias("predicted_time"),
    )


def _update_trip_state(
    run: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a trip's first entity per snapshot, stopping at the first gap in its snapshot numbers."""
    if state.hasTimedOut:
        state.remove()
        return
    # Use NumPy because this is called once per run and batch, and pandas has far higher per-operation overhead.
    first_chunk, *remaining_chunks = chunks
    entities = (
        pd.concat([first_chunk, *remaining_chunks]) if remaining_chunks else first_chunk
    )
    snapshot_numbers = entities["snapshot_no"].to_numpy()
    sort_indices = np.lexsort((entities["entity_pos"].to_numpy(), snapshot_numbers))
    unique_numbers, first_indices = np.unique(
        snapshot_numbers[sort_indices], return_index=True
    )
    last_accepted = state.get[0] if state.exists else int(unique_numbers[0]) - 1
    new_indices = sort_indices[first_indices[unique_numbers > last_accepted]]
    accepted_indices = new_indices[
        snapshot_numbers[new_indices] == last_accepted + 1 + np.arange(len(new_indices))
    ]
    state.update((last_accepted + len(accepted_indices),))
    state.setTimeoutTimestamp(int(entities["heard_ms"].to_numpy().max()))
    if len(accepted_indices):
        updates = entities["stop_updates"].to_numpy()[accepted_indices]
        yield pd.DataFrame(
            {
                **dict(zip(RUN_KEY, run)),
                "snapshot_no": snapshot_numbers[accepted_indices],
                "stop_updates": updates,
            }
        )

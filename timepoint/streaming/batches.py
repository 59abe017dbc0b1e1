"""Shared helpers for starting streaming queries and persisting micro-batch rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from timepoint.sources.location import HadoopPath
from timepoint.sources.warehouse import Warehouse, empty_dataframe
from timepoint.tables import LONG, Table, struct_of

_DATE_PARTITION_PREFIX = "archive_date="


def get_stream_folder(warehouse: Warehouse, table: Table) -> str:
    """Return the directory for the checkpoint and logs of the stream that writes to ``table``."""
    return f"{warehouse.root}/streams/{table.name}"


def build_stream_writer(
    rows: DataFrame, warehouse: Warehouse, table: Table, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers at ``interval`` (e.g. ``"5 minutes"``), or uses ``availableNow`` if it is unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{get_stream_folder(warehouse, table)}/checkpoint"
    return rows.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    table: Table,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query from :func:`build_stream_writer` that passes each micro-batch and its ID to ``handle_batch``."""
    return (
        build_stream_writer(rows, warehouse, table, interval)
        .foreachBatch(handle_batch)
        .start()
    )


class BatchLog:
    """Micro-batch rows partitioned by ``archive_date`` and ``batch_id``. A retried batch overwrites its own rows."""

    def __init__(
        self, warehouse: Warehouse, table: Table, name: str, schema: StructType
    ):
        self._spark = warehouse.spark
        self._home = HadoopPath(
            self._spark, f"{get_stream_folder(warehouse, table)}/{name}.parquet"
        )
        self._schema = StructType([*schema, *struct_of(batch_id=LONG)])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.withColumn("batch_id", lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive_date", "batch_id")
            .parquet(self._home.path)
        )

    def days_of(self, batch_id: int) -> list[str]:
        """Return the archive dates for which a batch wrote rows."""
        partition_dirs = self._home.holders_of(f"batch_id={batch_id}")
        return [name.removeprefix(_DATE_PARTITION_PREFIX) for name in partition_dirs]

    def read(self, days: Collection | None = None) -> DataFrame:
        """Read the rows of all batches, optionally limited to the given days."""
        partition_dirs = [
            name
            for name in self._home.names()
            if name.startswith(_DATE_PARTITION_PREFIX)
        ]
        if days is not None:
            partition_dirs = sorted(
                set(partition_dirs) & {f"{_DATE_PARTITION_PREFIX}{day}" for day in days}
            )
        return self._read(partition_dirs)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch without listing the files of other batches."""
        partition_dirs = [
            f"{_DATE_PARTITION_PREFIX}{day}/batch_id={batch_id}"
            for day in self.days_of(batch_id)
        ]
        return self._read(partition_dirs).drop("batch_id")

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._home.path
        )
        return reader.parquet(*(f"{self._home.path}/{name}" for name in partition_dirs))

"""Builders for synthetic test rows, snapshots and archives."""

from __future__ import annotations

import gzip
import io
import json
import tarfile
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timepoint.sources.warehouse import StoredTable
from timepoint.tables import Table

TOKYO_EPOCH = datetime(1970, 1, 1, 9)


def create_df(
    spark: SparkSession, table: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with a table's schema or a DDL schema. Omitted trailing values are null."""
    schema = StructType.fromDDL(table) if isinstance(table, str) else table.schema
    return spark.createDataFrame(_as_arrow(schema, rows), schema)


def write_table(
    folder: Path, table: Table, rows: Iterable[tuple], name: str | None = None
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _as_arrow(table.schema, rows), folder / f"{name or table.name}.parquet"
    )


def write_files(root: Path, files: Iterable[tuple[str, str | bytes]]) -> None:
    for path, content in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(_as_bytes(content))


def list_parquet_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the Parquet part files under a folder. Names change on every rewrite."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


def list_active_files(stored_table: StoredTable) -> set[str]:
    """Return the data files in the table's latest version."""
    return {uri.removeprefix("file://") for uri in stored_table.read().inputFiles()}


def days_of(paths: Iterable[str]) -> set[date]:
    return {
        date.fromisoformat(path.partition("archive_date=")[2][:10]) for path in paths
    }


def seconds(time_of_day: str) -> int:
    """Convert ``HH:MM`` or ``HH:MM:SS`` to seconds since midnight."""
    return sum(
        int(part) * unit for part, unit in zip(time_of_day.split(":"), (3600, 60, 1))
    )


def at(day: date, time_of_day: str | int) -> datetime:
    offset_seconds = (
        seconds(time_of_day) if isinstance(time_of_day, str) else time_of_day
    )
    return datetime.combine(day, time()) + timedelta(seconds=offset_seconds)


def epoch(local_time: datetime) -> int:
    return int((local_time - TOKYO_EPOCH).total_seconds())


def label(day: date) -> str:
    return f"{day.year}年{day.month:02}月{day.day:02}日"


def snapshot_path(
    agency: str, day: date, name: object, feed: str = "TripUpdate"
) -> str:
    return f"data/{agency}/{feed}/{label(day)}/{name}.json"


def archive_path(day: date, site: str = "site") -> str:
    return f"{site}/zip/{label(day)}.tar.gz"


def entity(
    trip_id: str | None, *predictions: tuple[int, datetime], relationship=None
) -> dict:
    trip = {"tripId": trip_id, "scheduleRelationship": relationship}
    update = {"trip": {key: value for key, value in trip.items() if value is not None}}
    if predictions:
        update["stopTimeUpdate"] = [
            {"stopSequence": sequence, "arrival": {"time": str(epoch(local_time))}}
            for sequence, local_time in predictions
        ]
    return {"tripUpdate": update}


def snapshot_json(*entities: dict) -> str:
    return json.dumps(
        {"header": {}, "entity": entities} if entities else {"header": {}}
    )


def archive(members: Iterable[tuple[str, str | bytes | None]]) -> bytes:
    """Build a gzipped tar archive. Members whose content is ``None`` become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, content in members:
            info, data = tarfile.TarInfo(name), _as_bytes(content or b"")
            info.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return gzip.compress(buffer.getvalue(), mtime=0)


def _as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def _as_arrow(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

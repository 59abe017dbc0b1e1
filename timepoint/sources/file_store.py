"""List and read the files of a folder tree on the executors.

Spark's built-in file source lists on one machine, ignores names that start with an underscore, skips
empty files and loads each file fully into memory. Here tasks access storage directly through PyArrow,
which supports mounted filesystems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import io
import re
import time
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline, lit, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from timepoint.functions.shipping import register_module_by_value
from timepoint.operators.unions import union_all
from timepoint.session import get_shuffle_partitions
from timepoint.sources.location import HadoopPath
from timepoint.sources.scratch import ScratchDir
from timepoint.tables import BINARY, LONG, STRING, struct_of

register_module_by_value(__name__)

# Per-task limits: bytes of rows to buffer, and entries to list before the remaining folders are redistributed.
BUFFER_BYTES = 32 * 1024 * 1024
TASK_NAMES = 20_000

# Size of the byte ranges that text files are split into for reading.
SPLIT_BYTES = 2 * 1024 * 1024

# ``root`` is a URI, ``file_path`` is relative to it, and ``modified`` is in epoch seconds.
LISTING_SCHEMA = struct_of(root=STRING, file_path=STRING, size=LONG, modified=LONG)

# A folder's matching ``files``, a ``digest`` of their paths, sizes and mtimes, and the folder's own mtime if it
# will reliably change when a new file arrives. For a deleted folder, only ``folder`` is set.
FOLDER_SCHEMA = struct_of(
    folder=STRING,
    modified_ns=LONG,
    digest=STRING,
    files=ArrayType(struct_of(file_path=STRING, size=LONG, modified_ns=LONG)),
)

# With coarse timestamps and clock skew, a folder modified this recently may change again and keep the same mtime.
_MTIME_GRACE_PERIOD_NS = 60 * 10**9

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Approximate in-memory size of a list element as a Python object.
_ELEMENT_BYTES = 256


class PathFilter(NamedTuple):
    """Regexes for the file paths to include and the folder paths to prune from traversal."""

    files: str
    barren_folders: str

    def sort_out(self, entries: list[fs.FileInfo]) -> tuple[list[tuple], list[str]]:
        """Split a folder's entries into sorted matching files and subfolders to traverse."""
        files = (
            entry
            for entry in entries
            if entry.is_file and re.search(self.files, entry.path)
        )
        folders = (
            entry.path for entry in entries if entry.type == fs.FileType.Directory
        )
        return (
            sorted((file.path, file.size, file.mtime_ns) for file in files),
            [
                folder
                for folder in folders
                if not re.search(self.barren_folders, folder)
            ],
        )


class FileStore:
    """Executor-side access to the files under a root URI."""

    def __init__(self, root: str):
        self._root = root

    @cached_property
    def _mounted(self) -> fs.FileSystem:
        filesystem, path = fs.FileSystem.from_uri(self._root)
        return fs.SubTreeFileSystem(path, filesystem)

    def entries(self, folder: str) -> list[fs.FileInfo] | None:
        """List a folder, or return ``None`` if a collector has deleted it. Raises if the root is missing."""
        try:
            return self._mounted.get_file_info(fs.FileSelector(folder))
        except (FileNotFoundError, NotADirectoryError):
            if not folder:
                raise
            return None

    def settled_time(self, folder: str) -> int | None:
        """Return a folder's mtime, or ``None`` if it is within the grace period or the store doesn't track it."""
        mtime_ns = self._mounted.get_file_info(folder).mtime_ns
        return (
            mtime_ns
            if mtime_ns and time.time_ns() - mtime_ns > _MTIME_GRACE_PERIOD_NS
            else None
        )

    def open(self, path: str) -> pa.NativeFile:
        return self._mounted.open_input_stream(
            path, compression=None, buffer_size=1024 * 1024
        )

    def lines(self, path: str, start: int, end: int) -> bytes:
        """Read a file's header line plus the data lines that begin in the byte range ``[start, end)``."""
        with io.BufferedReader(self._mounted.open_input_file(path)) as file:
            header = file.readline()
            file.seek(max(start - 1, 0))
            file.readline()
            if file.tell() >= end:
                return header
            return header + file.read(end - 1 - file.tell()) + file.readline()


class FileStoreCache(dict):
    """Caches one :class:`FileStore` per root, created on first access."""

    def __missing__(self, root: str) -> FileStore:
        return self.setdefault(root, FileStore(root))


class _FolderWalker:
    """Traverses folders within one task. ``names`` counts listed entries and ``waiting`` queues new subfolders."""

    def __init__(self, store: FileStore, wanted: PathFilter, sweep: bool):
        self._store = store
        self._wanted = wanted
        self._sweep = sweep
        self.names, self.waiting = 0, deque()

    def visit(
        self,
        folder: str,
        modified_ns: int | None = None,
        digest: str | None = None,
        subfolders: list | None = None,
    ) -> tuple | None:
        """Return a folder's row, or ``None`` if it is unchanged from the given state."""
        # Read the mtime before listing, so a file that arrives mid-listing is detected as a change next time.
        current_mtime_ns = self._store.settled_time(folder)
        if (
            current_mtime_ns is not None
            and current_mtime_ns == modified_ns
            and not self._sweep
        ):
            return None
        if (entries := self._store.entries(folder)) is None:
            return folder, None, None, None, None
        files, current_subfolders = self._wanted.sort_out(entries)
        self.names += len(entries)
        self.waiting.extend(
            sorted(set(current_subfolders).difference(subfolders or ()))
        )
        offset = current_mtime_ns, hashlib.sha256(repr(files).encode()).hexdigest()
        return (
            None if offset == (modified_ns, digest) else (folder, *offset, files, None)
        )


def list_files(
    spark: SparkSession, root: str, wanted: PathFilter, scratch: ScratchDir
) -> DataFrame:
    """Recursively list matching files as :data:`LISTING_SCHEMA` rows, materialized in ``scratch``."""
    return explode_to_listing(
        list_folders(spark, root, wanted, scratch).select(inline("files")), root
    )


def explode_to_listing(files: DataFrame, root: str) -> DataFrame:
    """Convert exploded :data:`FOLDER_SCHEMA` file entries to :data:`LISTING_SCHEMA`, preserving extra columns."""
    with_root_df = files.select(
        lit(resolve_store_uri(files.sparkSession, root)).alias("root"), "*"
    )
    return with_root_df.withColumn("modified", expr(f"modified_ns DIV {10**9}")).drop(
        "modified_ns"
    )


def list_folders(
    spark: SparkSession,
    root: str,
    wanted: PathFilter,
    scratch: ScratchDir,
    known: DataFrame | None = None,
    sweep: bool = False,
) -> DataFrame:
    """List all folders, or those that differ from ``known``, as :data:`FOLDER_SCHEMA` rows materialized in ``scratch``.

    Known folders with an unchanged mtime are skipped unless ``sweep`` is set. Each task descends into new
    subfolders until it has listed :data:`TASK_NAMES` entries. Unvisited folders are redistributed in the next round.
    """
    uri = resolve_store_uri(spark, root)
    max_entries = TASK_NAMES
    schema = StructType([*FOLDER_SCHEMA, *struct_of(unentered=STRING)])

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        walker = _FolderWalker(FileStore(uri), wanted, sweep)
        for batch in batches:
            yield from filter(None, (walker.visit(**row) for row in batch.to_pylist()))
        while walker.waiting and walker.names < max_entries:
            if row := walker.visit(walker.waiting.popleft()):
                yield row
        yield from ((None, None, None, None, folder) for folder in walker.waiting)

    root_df = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
    result_dfs = []
    pending_df = (
        root_df
        if known is None
        else repartition_listing(_with_subfolders(known), "folder")
    )
    while True:
        listed_df = scratch.hold(
            pending_df.mapInArrow(
                lambda batches: in_batches(walk_folders(batches), schema), schema
            )
        )
        result_dfs.append(listed_df.where("folder IS NOT NULL").drop("unentered"))
        unvisited_df = listed_df.selectExpr("unentered AS folder").dropna()
        if unvisited_df.isEmpty():
            return union_all(result_dfs)
        pending_df = repartition_listing(unvisited_df, "folder")


def repartition_listing(listing_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a listing, by ``file_path`` by default, since its rows are small but expensive to process."""
    return listing_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession),
        *(partition_cols or ["file_path"]),
    )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Add each listed file's ``content``. Supports streaming DataFrames."""
    schema = StructType([*listing_df.schema, *struct_of(content=BINARY)])

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stores = FileStoreCache()
        for batch in batches:
            for row in batch.to_pylist():
                with stores[row["root"]].open(row["file_path"]) as file:
                    yield *row.values(), file.read()

    return repartition_listing(listing_df).mapInArrow(
        lambda batches: in_batches(read_files(batches), schema), schema
    )


def with_content_splits(
    listing_df: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like :func:`with_content`, but return one row per byte range, for files with a header line.

    Each split contains the header and the lines that begin in its range, so it can be parsed independently.
    Splits are repartitioned before reading, so a file of any size is distributed across tasks.
    """
    splits_df = listing_df.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes}L)) AS start"
    )
    schema = StructType([*splits_df.schema, *struct_of(content=BINARY)])

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stores = FileStoreCache()
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                yield *row.values(), stores[row["root"]].lines(
                    row["file_path"], start, start + split_bytes
                )

    repartitioned_df = repartition_listing(splits_df, "file_path", "start")
    return repartitioned_df.mapInArrow(
        lambda batches: in_batches(read_splits(batches), schema), schema
    )


def in_batches(
    rows: Iterable[tuple], schema: StructType, buffer_bytes: int = BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, each with about ``buffer_bytes`` of string, binary and list data."""
    arrow_schema = to_arrow_schema(schema)
    buffer = []
    buffered_size = 0
    for row in rows:
        buffer.append(row)
        buffered_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        buffered_size += sum(
            len(value) * _ELEMENT_BYTES for value in row if isinstance(value, list)
        )
        if buffered_size >= buffer_bytes:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=arrow_schema)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=arrow_schema)


def resolve_store_uri(spark: SparkSession, root: str) -> str:
    """Resolve a folder path to a PyArrow-compatible URI."""
    scheme, rest = HadoopPath(spark, root).uri().split(":", 1)
    return f"{_SCHEMES.get(scheme, scheme)}:{rest}"


def _with_subfolders(known: DataFrame) -> DataFrame:
    parent = regexp_replace("folder", r"/?[^/]+\z", "").alias("folder")
    subfolders_df = (
        known.where("folder != ''")
        .groupBy(parent)
        .agg(collect_list("folder").alias("subfolders"))
    )
    return known.drop("files").join(subfolders_df, "folder", "left")

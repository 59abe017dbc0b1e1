"""A streaming source of new and replaced files in a folder tree.

The watcher stores an *offset* per folder: its mtime, plus the size and mtime of each file. A poll checks
every folder's mtime, lists only the folders where it changed, and diffs only those whose files differ.
Cost therefore scales with the changed folders, and backfilled files are detected regardless of their mtime.
Object stores have no folder mtimes, so every folder is listed there, but still only changed ones are diffed.

New file versions are appended to a manifest, which the stream reads. Deleting a file does not retract
any rows, because collectors routinely clean up their files.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    inline,
    isnull,
)
from pyspark.sql.types import StructType

from timepoint.sources.file_store import (
    FOLDER_SCHEMA,
    LISTING_SCHEMA,
    PathFilter,
    explode_to_listing,
    list_folders,
)
from timepoint.sources.folders import read_parquet_stream
from timepoint.sources.location import HadoopPath
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.warehouse import Warehouse
from timepoint.tables import BOOLEAN, STRING, Partitioning, Table, struct_of

# ``resent`` is true if the file replaces an earlier version at the same path.
MANIFEST_SCHEMA = StructType([*LISTING_SCHEMA, *struct_of(resent=BOOLEAN)])

# Partition offsets by the date in the folder name, so a poll reads file lists only for the affected days.
_FOLDER_DAY_EXPR = "'d' || translate(regexp_extract(folder, '[0-9]{4}年[0-9]{2}月[0-9]{2}日$', 0), '年月日', '--')"
OFFSETS = Table(
    "folder_offsets", FOLDER_SCHEMA, Partitioning("shelf", STRING, _FOLDER_DAY_EXPR)
).keyed(["folder"])


class FolderWatcher:
    """Watches ``root`` for files matching ``path_filter`` and persists its state in ``state_dir``.

    Renaming a file into place updates its folder's mtime, but overwriting it in place does not. Overwrites
    are detected when the folder next changes, or by a *sweep*, a full scan that lists every folder. If
    ``sweep_every`` is N, the first poll and every Nth poll after it are sweeps.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        path_filter: PathFilter,
        state_dir: str,
        sweep_every: int | None = None,
    ):
        self._spark = spark
        self._root = root
        self._wanted = path_filter
        self._sweep_every = sweep_every
        self._polls = itertools.count()
        self._offsets = Warehouse(spark, state_dir)[OFFSETS]
        self._drafts, self._manifest = (
            HadoopPath(spark, f"{state_dir}/{name}") for name in ("drafts", "manifest")
        )
        self._manifest.make_folder()

    def poll(self) -> None:
        """Append each new file version to the manifest exactly once, even if a poll is interrupted.

        The manifest is left untouched if there are no new versions.
        """
        self._publish_draft()
        offsets_df = self._offsets.read() if self._offsets.exists() else None
        is_full_scan = (
            self._sweep_every is not None and next(self._polls) % self._sweep_every == 0
        )
        with ScratchDir(self._spark) as scratch:
            changed_df = list_folders(
                self._spark, self._root, self._wanted, scratch, offsets_df, is_full_scan
            )
            if not (changed_partitions := self._offsets.partitions_of(changed_df)):
                return
            previous_df = self._offsets.read(changed_partitions).selectExpr(
                "folder", "files AS before"
            )
            new_files_df = (
                changed_df.join(previous_df, "folder", "left")
                .withColumn("before", coalesce("before", array()))
                .select(
                    inline(array_except("files", "before")),
                    col("before.file_path").alias("resent"),
                )
                .withColumn("resent", array_contains("resent", col("file_path")))
            )
            if not new_files_df.isEmpty():
                commit_id = uuid.uuid4().int
                explode_to_listing(new_files_df, self._root).hint(
                    "rebalance"
                ).write.parquet((self._drafts / str(commit_id)).path)
                self._offsets.merge(
                    changed_df.withColumn("withdrawn", isnull("digest")),
                    stamp=commit_id,
                )
                self._publish_draft()
        if self._offsets.fold_deltas():
            self._offsets.expire()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the :data:`MANIFEST_SCHEMA` rows appended by each poll."""
        return read_parquet_stream(self._spark, self._manifest.path, MANIFEST_SCHEMA)

    def _publish_draft(self) -> None:
        """Move a staged draft into the manifest, but only once the offsets are committed with its ID."""
        draft_name = str(self._offsets.stamp())
        if (self._drafts / draft_name).exists():
            (self._drafts / draft_name).move_to(self._manifest / draft_name)

"""Versioned, partitioned Parquet tables with atomic commits.

Each write puts its rows in a new directory and then commits a :mod:`version <timepoint.sources.versions>`
that references it. A DataFrame keeps reading the version it was opened on. With this snapshot isolation,
writes never block readers, a job can read the rows it is overwriting, and an aborted write has no effect.

Keyed tables also support *deltas*, which contain only the changed rows. Deltas are merged on read with an
anti-join and compacted by :meth:`StoredTable.fold_deltas`.

A table with no committed version falls back to the plain Parquet table ``<name>.parquet``, if it exists.
That table is never modified; the first write starts from a copy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, str_to_map, xxhash64
from pyspark.sql.types import StructType

from timepoint.session import limit_listing_parallelism
from timepoint.sources.location import HadoopPath, StorageUsage
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.versions import (
    Layer,
    Version,
    VersionLog,
    only,
    overriding,
    partitions_in,
    without,
)
from timepoint.tables import BOOLEAN, STRING, Table, struct_of

# Maximum rows per Parquet row group. Files are sorted by agency, so readers can skip other agencies' row groups.
ROW_GROUP_ROWS = 250_000

# Maximum number of layers a partition can have before it needs compaction.
MOST_LAYERS = 8

# A row filter that depends only on the key columns.
KeyFilter = Callable[[DataFrame], DataFrame]


class Warehouse:
    """The root directory in which jobs store their tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage that is deleted when the application ends."""
        return cls(spark, ScratchDir(spark).path)

    def __getitem__(self, table: Table) -> StoredTable:
        return StoredTable(self, table)

    def require(self, table: Table) -> DataFrame:
        """Read a table written by an upstream job, raising ``ValueError`` if it does not exist."""
        stored_table = self[table]
        if not stored_table.exists():
            raise ValueError(f"{self.root} has no table {table.name} yet")
        return stored_table.read()


class StoredTable:
    """A table in a warehouse. A table that was never written reads as empty.

    Only one job should write to it at a time. A write that conflicts with a concurrent commit raises
    :class:`~timepoint.sources.versions.ConflictingChange`. A ``stamp`` is an idempotency token stored
    with the commit, so a caller can later check whether that write succeeded.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._spark = warehouse.spark
        self._table = table
        self._partitioning = table.partitioning
        self._home = HadoopPath(self._spark, table.home_in(warehouse.root))
        self._plain = HadoopPath(self._spark, table.path_in(warehouse.root))
        self._log = VersionLog(self._home)

    def exists(self) -> bool:
        return self.version() > 0 or self._plain.exists()

    def version(self) -> int:
        """Return the latest version number, which each commit increments by one."""
        return self._log.latest().number

    def stamp(self) -> int | None:
        """Return the most recent stamp committed since the table was last overwritten, if any."""
        return self._log.latest().stamp

    def read(
        self,
        partitions: Collection | None = None,
        version: int | None = None,
        agencies: Collection[str] | None = None,
        narrow: KeyFilter = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest or a given version. If ``partitions`` is set, all others are pruned before file listing.

        If ``agencies`` is set, other agencies' row groups are skipped, including in deltas. ``narrow`` is
        applied before deltas are merged, so the keys it filters out never reach the join.
        """
        agency_filter = lit(True) if agencies is None else col("agency").isin(*agencies)
        read_version = self._log.latest() if version is None else self._log.get(version)
        if not read_version.number and self._plain.exists():
            return narrow(
                self._plain_rows(partitions).filter(agency_filter)
            ).selectExpr(*self._table.columns)
        layers = (
            read_version.layers
            if partitions is None
            else only(read_version.layers, _to_string_set(partitions))
        )
        rows = self._merged(
            layers, agency_filter if "agency" in self._table.key else "true", narrow
        ).filter(agency_filter)
        if any(layer.delta for layer in layers):
            rows = rows.filter("withdrawn IS NOT TRUE")
        return rows.selectExpr(*self._table.columns)

    def keys_merged(self, stamp: int) -> DataFrame:
        """Return the keys in the delta with this stamp. They are only available until that delta is compacted."""
        deltas = [
            layer
            for layer in self._log.latest().layers
            if layer.delta and layer.stamp == stamp
        ]
        return self._scan(deltas).select(*self._table.key)

    def partitions(self) -> list[str]:
        """Return the non-empty partitions as sorted strings. Only partitions with deltas need to be scanned."""
        latest = self._log.latest()
        to_scan = (
            partitions_in(layer for layer in latest.layers if layer.delta)
            if latest.number
            else None
        )
        non_empty = self.partitions_of(self.read(to_scan)) if to_scan != set() else []
        return sorted(
            partitions_in(latest.layers).difference(to_scan or ())
            | _to_string_set(non_empty)
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``. Daily partitioning bounds the result to one per day."""
        values_df = rows.selectExpr(self._partitioning.expression).distinct()
        return [value for (value,) in values_df.collect()]

    def versions(self) -> DataFrame:
        """Return each non-empty partition with a ``version`` that changes on every write to it."""
        latest = self._log.latest()
        column = self._partitioning.column
        if not latest.number and self._plain.exists():
            file_hash = xxhash64(
                "_metadata.file_path", "_metadata.file_modification_time"
            ).cast("decimal(28, 0)")
            by_partition = self._plain_rows().groupBy(
                expr(self._partitioning.expression).alias(column)
            )
            return by_partition.agg(F.sum(file_hash).cast("string").alias("version"))
        latest_layers = {
            partition: layer.name
            for layer in latest.layers
            for partition in layer.partitions
        }
        encoded = lit(
            " ".join(
                f"{partition}/{latest_layers[partition]}"
                for partition in self.partitions()
            )
            or None
        )
        pairs_df = self._spark.range(1).select(
            explode(str_to_map(encoded, lit(" "), lit("/")))
        )
        return pairs_df.select(
            col("key").cast(self._partitioning.kind).alias(column),
            col("value").alias("version"),
        )

    def usage(self, partition: object) -> list[StorageUsage]:
        """Return the file count and size of each layer within a partition, oldest first."""
        layers = only(self._log.latest().layers, [str(partition)])
        return [self._folder(layer.name, str(partition)).usage() for layer in layers]

    def replace(
        self, rows: DataFrame, *, clustered: bool = False, stamp: int | None = None
    ) -> None:
        """Overwrite the table. Set ``clustered`` to skip the shuffle if rows are already clustered by partition."""
        base = self._log.latest()
        self._commit(
            base._replace(stamp=None),
            [],
            self._write(base, rows, stamp, clustered=clustered),
        )

    def append(self, rows: DataFrame, *, stamp: int | None = None) -> None:
        """Append rows without deduplicating against existing data."""
        base = self._base()
        self._commit(base, base.layers, self._write(base, rows, stamp))

    def replace_partitions(
        self,
        rows: DataFrame,
        cleared: Collection = (),
        *,
        clustered: bool = False,
        stamp: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Those in ``cleared`` are truncated even without new rows."""
        self.rewrite_partitions(lambda: rows, cleared, clustered=clustered, stamp=stamp)

    def rewrite_partitions(
        self,
        rewrite: Callable[[], DataFrame],
        cleared: Collection = (),
        *,
        clustered: bool = False,
        stamp: int | None = None,
    ) -> None:
        """Like :meth:`replace_partitions`, for rows that ``rewrite`` derives from this table.

        The base version is captured before the table is read, so a concurrent commit is never overwritten.
        """
        base = self._base()
        layer = self._write(base, rewrite(), stamp, clustered=clustered)
        self._commit(
            base,
            without(base.layers, _to_string_set(cleared).union(layer.partitions)),
            layer,
        )

    def replace_groups(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        affected_partitions: Collection | None = None,
    ) -> None:
        """Replace the stored rows that match ``keys_df`` with ``rows``, rewriting their partitions.

        The columns of ``keys_df`` must determine the partition. Pass ``affected_partitions``
        if known, to skip the Spark job that computes them.
        """
        if affected_partitions is None:
            affected_partitions = self.partitions_of(keys_df)

        def build_replacement_rows() -> DataFrame:
            unchanged_df = self.read(affected_partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            return unchanged_df.unionByName(self._table.conform(rows))

        if affected_partitions:
            self.rewrite_partitions(build_replacement_rows, affected_partitions)

    def merge(self, changes_df: DataFrame, *, stamp: int | None = None) -> None:
        """Upsert rows by writing only a delta, which replaces all stored rows with the same keys.

        A row with ``withdrawn`` set to true is a tombstone: it deletes the stored rows for its key.
        """
        if not self._table.key:
            raise ValueError(f"the table {self._table.name} has no key to merge by")
        base = self._base()
        self._commit(
            base, base.layers, self._write(base, changes_df, stamp, delta=True)
        )

    def fold_deltas(self) -> bool:
        """Compact the newest layers of partitions exceeding :data:`MOST_LAYERS`. Return whether any were compacted.

        A layer is included only once the newer layers add up to its size. Each row is therefore rewritten a
        logarithmic number of times, and a few small deltas never trigger the rewrite of a large partition.
        """
        layer_counts = Counter(
            partition
            for layer in self._log.latest().layers
            for partition in layer.partitions
        )
        partitions_to_compact = [
            partition
            for partition, count in layer_counts.items()
            if count > MOST_LAYERS
        ]
        for partition in partitions_to_compact:
            base, sizes = self._log.latest(), [
                usage.bytes for usage in self.usage(partition)
            ]
            layers = only(base.layers, [partition])
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            to_merge = (
                layers[start:]
                if all(layer.delta for layer in layers[start:])
                else layers
            )
            is_delta = len(to_merge) < len(layers)
            layer = self._write(
                base,
                self._merged(to_merge) if is_delta else self.read([partition]),
                delta=is_delta,
            )
            older_layers = [
                existing for existing in base.layers if existing.name < to_merge[0].name
            ]
            self._commit(
                base,
                older_layers + without(base.layers[len(older_layers) :], [partition]),
                layer,
            )
        return bool(partitions_to_compact)

    def expire(self, keep: int = 1) -> list[str]:
        """See :meth:`~timepoint.sources.versions.VersionLog.expire`."""
        return self._log.expire(keep)

    def _base(self) -> Version:
        if not self.version() and self._plain.exists():
            self.replace(self.read())
        return self._log.latest()

    def _write(
        self,
        base: Version,
        rows: DataFrame,
        stamp: int | None = None,
        *,
        delta: bool = False,
        clustered: bool = False,
    ) -> Layer:
        """Write a new layer, first clustering rows by partition. Spark splits large partitions across tasks."""
        table = self._table
        layer_name = self._log.name_layer(base)
        partition_columns = []
        rows = (
            table.variant(table.name, withdrawn=BOOLEAN) if delta else table
        ).conform(rows)
        if self._partitioning:
            partition_columns = [self._partitioning.column]
            rows = rows.withColumn(
                self._partitioning.column, expr(self._partitioning.expression)
            )
            rows = rows if clustered else rows.hint("rebalance", *partition_columns)
            rows = rows.sortWithinPartitions(
                *dict.fromkeys([*partition_columns, *table.order])
            )
        writer = rows.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
        writer.parquet(
            self._folder(layer_name).path, partitionBy=partition_columns or None
        )
        return Layer(layer_name, self._written_to(layer_name), delta, stamp)

    def _commit(self, base: Version, kept: Sequence[Layer], layer: Layer) -> None:
        layers = [*kept, layer] if layer.partitions else kept
        self._log.commit(
            Version(
                base.number + 1,
                layers,
                base.stamp if layer.stamp is None else layer.stamp,
            )
        )

    def _merged(
        self,
        layers: Sequence[Layer],
        key_predicate: Column | str = "true",
        narrow: KeyFilter = lambda rows: rows,
    ) -> DataFrame:
        """Return the rows and tombstones not superseded by a later delta. Only partitions with deltas are joined."""
        deltas = overriding(layers)
        if not deltas:
            return narrow(self._scan(layers))
        delta_partitions = partitions_in(deltas)
        key = self._table.key
        alias_exprs = (f"{name} AS later_{name}" for name in [*key, "layer"])
        delta_keys_df = narrow(self._scan(deltas).filter(key_predicate)).selectExpr(
            *alias_exprs
        )
        join_expr = " AND ".join(
            [*(f"{name} <=> later_{name}" for name in key), "layer < later_layer"]
        )
        latest_df = narrow(self._scan(only(layers, delta_partitions))).join(
            delta_keys_df, expr(join_expr), "left_anti"
        )
        return latest_df.unionByName(
            narrow(self._scan(without(layers, delta_partitions)))
        )

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        schema = StructType(
            [*self._table.schema, *struct_of(withdrawn=BOOLEAN, layer=STRING)]
        )
        if not layers:
            return empty_dataframe(self._spark, schema)
        parts = (
            (layer.name, part)
            for layer in layers
            for part in ([None] if layer.whole else layer.partitions)
        )
        reader = self._spark.read.schema(schema).option("basePath", self._home.path)
        with limit_listing_parallelism(self._spark):
            return reader.parquet(
                *(self._folder(*part).path for part in parts)
            ).selectExpr(*schema.names)

    def _plain_rows(self, partitions: Collection | None = None) -> DataFrame:
        rows = self._spark.read.schema(self._table.schema).parquet(self._plain.path)
        if partitions is None:
            return rows
        return rows.filter(
            expr(self._partitioning.expression)
            .cast("string")
            .isin(_to_string_set(partitions))
        )

    def _folder(self, layer: str, partition: str | None = None) -> HadoopPath:
        """Return a layer or partition directory. An unpartitioned table's only partition, ``""``, is the layer root."""
        layer_dir = self._log.folder_of(layer)
        return (
            layer_dir / f"{self._partitioning.column}={partition}"
            if partition
            else layer_dir
        )

    def _written_to(self, layer: str) -> list[str]:
        return (
            self._folder(layer).values_of(self._partitioning.column)
            if self._partitioning
            else [""]
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _to_string_set(partitions: Collection) -> set[str]:
    return set(map(str, partitions))

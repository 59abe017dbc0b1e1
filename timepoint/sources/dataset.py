"""Read-only access to a folder of input tables."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timepoint import tables
from timepoint.sources.warehouse import Warehouse
from timepoint.tables import Table


class Dataset:
    """Reads tables stored at ``<folder>/<name>.parquet``, each a single file or a folder of files.

    ``folder`` can also be the root of a :class:`~timepoint.sources.warehouse.Warehouse`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, table: Table) -> bool:
        return Warehouse(self.spark, self.folder)[table].exists()

    def read(self, table: Table) -> DataFrame:
        return Warehouse(self.spark, self.folder).require(table)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, registering the tables it references as temp views."""
        for name in tables.TABLES_BY_NAME.keys() & re.findall(
            r"\w+", statement.lower()
        ):
            if self.has(tables.TABLES_BY_NAME[name]):
                self.read(tables.TABLES_BY_NAME[name]).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.read(tables.ARRIVALS)

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.read(tables.STOP_TIMES)

    @cached_property
    def stops(self) -> DataFrame:
        return self.read(tables.STOPS)

    @cached_property
    def trips(self) -> DataFrame:
        return self.read(tables.TRIPS)

    @cached_property
    def service_days(self) -> DataFrame:
        return self.read(tables.SERVICE_DAYS)

    @cached_property
    def timetable_files(self) -> DataFrame:
        return self.read(tables.TIMETABLE_FILES)

    @cached_property
    def feed_snapshots(self) -> DataFrame:
        return repartition_files(self.read(tables.FEED_SNAPSHOTS), splits_per_core=0.5)

    @cached_property
    def feed_archives(self) -> DataFrame:
        return repartition_files(self.read(tables.FEED_ARCHIVES), splits_per_core=1)


def repartition_files(files_df: DataFrame, splits_per_core: float) -> DataFrame:
    """Repartition raw files across all cores, unless they already exceed ``splits_per_core`` partitions per core.

    Parsing a file costs far more than shuffling it. Large inputs have enough partitions and skip the shuffle.
    """
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() > splits_per_core * cores:
        return files_df
    return files_df.repartition(cores, "file_path")

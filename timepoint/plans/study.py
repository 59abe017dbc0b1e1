"""Shared inputs and default parameters for the named queries."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from timepoint.operators import cleaning, delays, sections, visits
from timepoint.operators.editions import (
    filter_by_editions,
    materialize_editions_by_day,
    filter_date_range,
)
from timepoint.operators.stops import with_stations
from timepoint.session import get_shuffle_partitions, run_concurrently
from timepoint.sources.dataset import Dataset
from timepoint.sources.raw_files import RawFileReader
from timepoint.sources.scratch import materialize
from timepoint.sources.snapshots import read_snapshots
from timepoint.sources.warehouse import Warehouse
from timepoint.tables import DELAYS, Table

# Cutoff dates: the first day not fully covered by the stored history and the raw files, respectively.
AS_OF = date(2024, 3, 28)
FILES_AS_OF = date(2024, 4, 3)
# Models are evaluated on this period just before the cutoff and trained on the earlier days.
HOLDOUT_PERIOD = timedelta(days=7)
# The default station to analyse: the platforms of one agency's central station.
STATION_AGENCY = "星見原交通"
STATION_PREFIX = "C100_"


class AnalysisContext(Dataset):
    """Provides a folder's input tables and the derived DataFrames used by most analyses."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date = AS_OF):
        super().__init__(spark, folder)
        self.as_of = as_of

    @cached_property
    def editions(self) -> DataFrame:
        """The edition in effect for each agency and day before the cutoff."""
        return materialize_editions_by_day(self.arrivals, self.stop_times, self.as_of)

    @property
    def observed(self) -> DataFrame:
        return filter_date_range(self.arrivals, end=self.as_of)

    def delays(self) -> DataFrame:
        """Compute delay rows without writing a table, as do ``known_delays`` and ``clean_delays``."""
        return delays.delays_for_editions(self.observed, self.stop_times, self.editions)

    def known_delays(self) -> DataFrame:
        return DELAYS.conform(
            delays.known_delays(
                self.observed,
                delays.select_schedule_columns(self.stop_times),
                self.editions,
            )
        )

    def clean_delays(self) -> DataFrame:
        return cleaning.derive_clean_delays(self.arrivals, self.stop_times, self.as_of)

    def planned_visits(self, routes: bool = False, stations: bool = False) -> DataFrame:
        """Return planned visits for the editions in effect, optionally with route and station columns."""
        planned = visits.planned_visits(self.stop_times, self.editions)
        if routes:
            planned = visits.with_routes(
                planned, filter_by_editions(self.trips, self.editions)
            )
        if stations:
            planned = with_stations(planned, self.stops)
        return planned

    def observe(self, planned: DataFrame) -> DataFrame:
        """Match arrivals before the cutoff to ``planned`` and return the visits with its attributes."""
        return visits.visits_for_editions(self.observed, planned, self.editions)

    def visits(self, routes: bool = False, stations: bool = False) -> DataFrame:
        return self.observe(self.planned_visits(routes, stations))

    def hops(self) -> DataFrame:
        return sections.hops(self.visits())

    def runs(self) -> DataFrame:
        return visits.summarise_runs(self.visits(routes=True))

    def snapshots(self) -> DataFrame:
        """Read unarchived snapshots from their table or directory tree, materialized to avoid reparsing."""
        return materialize(
            read_snapshots(RawFileReader(self.spark, self.folder).snapshots())
        )

    def reports(self, root: str | None) -> Warehouse:
        """Return the warehouse at ``root`` for rejected-input reports, or an application-scoped temporary one."""
        return Warehouse(self.spark, root) if root else Warehouse.temporary(self.spark)

    def warehouse(self, *input_tables: Table) -> Warehouse:
        """Create a temporary warehouse with copies of ``input_tables`` for a job to modify."""
        warehouse = Warehouse.temporary(self.spark)

        def copy_table(table: Table) -> None:
            range_columns = [expr(table.partitioning.expression), "agency", "trip_id"]
            df = self.read(table).repartitionByRange(
                get_shuffle_partitions(self.spark), *range_columns
            )
            warehouse[table].replace(df, clustered=True)

        run_concurrently(
            self.spark, *(partial(copy_table, table) for table in input_tables)
        )
        return warehouse

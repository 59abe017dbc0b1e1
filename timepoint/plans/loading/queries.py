"""Queries that run the load jobs and return the resulting tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE
from timepoint.jobs import arrivals, delays, timetables
from timepoint.keys import RUN_KEY, VISIT_KEY
from timepoint.operators.sections import scheduled_sections
from timepoint.operators.sizing import deal_by
from timepoint.plans.study import (
    AS_OF,
    FILES_AS_OF,
    STATION_AGENCY,
    STATION_PREFIX,
    AnalysisContext,
)
from timepoint.session import run_concurrently
from timepoint.sources import archives
from timepoint.sources.database import Database
from timepoint.sources.raw_files import RawFileReader
from timepoint.sources.scratch import ScratchDir, materialize
from timepoint.sources.timetable_files import STOP_FILES, read_records
from timepoint.sources.warehouse import Warehouse

DATABASE_URL_SETTING = "spark.timepoint.database.url"


def load_timetables(
    spark: SparkSession, folder: str, agencies: Sequence[str] | None = None
) -> DataFrame:
    """Rebuild the stop-time, stop and scheduled-section tables and return the stop times."""
    warehouse = Warehouse.temporary(spark)
    timetables.load_timetables(
        RawFileReader(spark, folder).timetables(), warehouse, agencies
    )
    return warehouse[tables.STOP_TIMES].read()


def load_trip_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the trips table so that route-level analyses can also run from raw files."""
    warehouse = Warehouse.temporary(spark)
    timetables.load_trips(RawFileReader(spark, folder).timetables(), warehouse)
    return warehouse[tables.TRIPS].read()


def read_stop_files(
    spark: SparkSession, folder: str, reports: str | None = None
) -> DataFrame:
    """Read the stop files of all editions into one typed DataFrame. Rejected files are reported."""
    files = RawFileReader(spark, folder).timetables()
    timetables.report_rejected_files(
        files, [STOP_FILES], AnalysisContext(spark, folder).reports(reports)
    )
    return read_records(files, STOP_FILES)


def merge_timetable_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly published and reissued editions and return the updated stop times."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse(tables.STOP_TIMES)
    timetables.merge_timetables(ctx.timetable_files, warehouse)
    return warehouse[tables.STOP_TIMES].read()


def archive_day_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the days that have archives, flagging those an incremental load would process."""
    ctx = AnalysisContext(spark, folder)
    return archives.summarize_archive_days(ctx.read(tables.FEED_ARCHIVES), ctx.arrivals)


def unpack_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the trip-update snapshots from the daily archives, plus one row per corrupt archive."""
    return archives.unpack_archives(RawFileReader(spark, folder).archives())


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Report each daily archive's corruption, or its contents and how many entries are misfiled."""
    return archives.audit_archives(RawFileReader(spark, folder).archives())


def load_arrivals_full(
    spark: SparkSession,
    folder: str,
    zone: str = DEFAULT_ZONE,
    agencies: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the arrivals table from all daily archives."""
    warehouse = Warehouse.temporary(spark)
    arrivals.load_arrivals(
        RawFileReader(spark, folder).archives(), warehouse, "all", zone, agencies
    )
    return warehouse[tables.ARRIVALS].read()


def load_arrivals_append(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Run the nightly load to append archived days not yet loaded, and return the arrivals table."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse(tables.ARRIVALS)
    arrivals.load_arrivals(ctx.feed_archives, warehouse, "append", zone)
    return warehouse[tables.ARRIVALS].read()


def reload_archive_days(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Reload all data covered by the archives and return the arrivals table."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse(tables.ARRIVALS)
    arrivals.reload_archive_days(ctx.feed_archives, warehouse, zone)
    return warehouse[tables.ARRIVALS].read()


def upsert_arrivals(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Upsert unarchived snapshots into the deduplicated arrivals and return each row with its outcome."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse()
    arrivals_table = warehouse[tables.ARRIVALS]
    repartition = partial(deal_by, rows=ctx.arrivals.count())
    arrivals_table.replace(repartition(ctx.arrivals, RUN_KEY).distinct())
    changes = arrivals.upsert_arrivals(ctx.feed_snapshots, warehouse, zone)
    merged = repartition(arrivals_table.read(), VISIT_KEY).join(
        repartition(changes.select(*VISIT_KEY, "outcome"), VISIT_KEY), VISIT_KEY, "left"
    )
    return merged.fillna({"outcome": "unchanged"})


def publish_delays_to_database(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    table: str = tables.CLEAN_DELAYS.name,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the cleaned delays to a database table and read them back.

    ``database`` defaults to the session's ``spark.timepoint.database.url``. If that is unset, a
    single-machine run falls back to an embedded database, which is visible only to its own process.
    """
    database = database or _configured_database(spark)
    with ScratchDir(spark) as scratch:
        database.replace(
            scratch.hold(AnalysisContext(spark, folder, as_of).clean_delays()), table
        )
    return tables.CLEAN_DELAYS.conform(database.read(table, split_by="archive_date"))


def _configured_database(spark: SparkSession) -> Database:
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return Database(spark, url) if url else Database.embedded(spark)

"""Tests comparing the archive queries with a sequential reference implementation."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import by_hand
from tests.support.builders import write_table
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from timepoint.plans.statements import statement
from timepoint.plans.study import AS_OF, FILES_AS_OF
from timepoint.sources.archives import unpack_archives
from timepoint.sources.dataset import Dataset
from timepoint.tables import ARRIVALS, STOP_TIMES

QUERIES = [
    "stream_archive_ingest",
    "unpack_archives",
    "load_arrivals_full",
    "load_arrivals_append",
    "reload_archive_days",
]


class Scenario:
    def __init__(self, results, folder, name):
        self.folder = folder
        self.result = lambda query: results.get(query, name)
        self.archives = collect_rows(
            pq.read_table(Path(folder, "feed_archives.parquet"))
        )
        self.stored = collect_rows(pq.read_table(Path(folder, "arrivals.parquet")))
        self.incoming = by_hand.archived_arrivals(self.archives)
        loaded_days = {row[1] for row in self.stored}
        self.appended = self.stored + [
            row for row in self.incoming if row[1] not in loaded_days
        ]


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def case(results, folders, tables):
    return Scenario(results, folders[tables], tables)


def run_reference_sql_with(folder, name, arrivals, stop_times):
    """Run the named SQL statement on the given tables with the later ``FILES_AS_OF`` cutoff and return its rows."""
    write_table(folder, ARRIVALS, arrivals)
    write_table(folder, STOP_TIMES, stop_times)
    return collect_rows(
        run_sql(folder, statement(name).replace(str(AS_OF), str(FILES_AS_OF)))
    )


def test_unpack_archives_matches_reference(case):
    assert_same_rows(
        case.result("unpack_archives"), by_hand.extract_archives(case.archives)
    )


def test_archives_larger_than_buffer_match_reference(spark, case):
    unpacked_df = unpack_archives(
        Dataset(spark, case.folder).feed_archives, buffer_bytes=5_000
    )
    assert_same_rows(unpacked_df, by_hand.extract_archives(case.archives))


@pytest.mark.parametrize("query", ["load_arrivals_full", "stream_archive_ingest"])
def test_full_load_matches_reference(case, query):
    assert case.incoming
    assert_same_rows(case.result(query), case.incoming)


def test_append_skips_days_already_loaded_for_any_agency(case):
    assert_same_rows(case.result("load_arrivals_append"), case.appended)


def test_reload_overwrites_by_agency_and_day(case):
    reloaded_keys = {row[:2] for row in case.incoming}
    unchanged_rows = [row for row in case.stored if row[:2] not in reloaded_keys]
    assert_same_rows(case.result("reload_archive_days"), unchanged_rows + case.incoming)

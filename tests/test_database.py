"""Tests for publishing to a SQL database, using an embedded in-process instance."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support.builders import create_df
from tests.support.compare import assert_same_rows
from timepoint.sources.database import Database
from timepoint.tables import ARRIVALS, DELAYS

# In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
SKIPPED = datetime(2024, 3, 10, 2, 30)
DOUBLED = datetime(2024, 11, 3, 1, 30)
ROWS = [
    ("交通𠮷", date(2024, 3, 10), "007 ", 1, None, SKIPPED, DOUBLED, -5),
    ("交通𠮷", date(2024, 3, 10), "007 ", 1, None, SKIPPED, DOUBLED, -5),
    (
        "a'b",
        date(2024, 11, 3),
        "",
        2,
        "長" * 40_000 + " ",
        None,
        datetime(1970, 1, 1),
        None,
    ),
]


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_round_trip_preserves_values(spark, database):
    database.replace(create_df(spark, DELAYS, ROWS), "kept")
    assert_same_rows(database.read("kept"), ROWS)
    assert_same_rows(
        replace(database, connections=3).read("kept", split_by="archive_date"), ROWS
    )


def test_timestamps_are_stored_as_local_time(spark, database):
    database.replace(create_df(spark, DELAYS, ROWS), "timed")
    result_df = database.query(
        'SELECT "delay" FROM timed WHERE HOUR("arrival_time") = 2'
    )
    assert_same_rows(result_df, [(-5,), (-5,)])


def test_replace_and_append(spark, database):
    database.append(create_df(spark, DELAYS, ROWS), "changing")
    database.replace(create_df(spark, DELAYS, ROWS[:1]), "changing")
    database.append(create_df(spark, DELAYS, ROWS[2:]), "changing")
    assert_same_rows(database.read("changing"), ROWS[1:])
    staging_tables_sql = (
        "SELECT tablename FROM sys.systables WHERE tablename LIKE '%UPLOAD%'"
    )
    assert database.query(staging_tables_sql).isEmpty()


def test_task_retry_does_not_duplicate_rows_or_restart_upload(spark, database):
    uploads = []

    class DuplicateCommitDatabase(Database):
        """Simulate task retries by committing a full and a partial write before the successful attempt."""

        def _writer(self, df, table):
            if not df.isEmpty():
                uploads.append(table)
                for attempt_df in (df, df.filter("delay IS NULL")):
                    super()._writer(attempt_df, table).mode("append").save()
            return super()._writer(df, table)

    DuplicateCommitDatabase(spark, database.url, connections=2).replace(
        create_df(spark, DELAYS, ROWS), "retried"
    )
    assert len(uploads) == 1
    assert_same_rows(database.read("retried"), ROWS)


def test_incomplete_upload_is_not_published(spark, database):
    class PartialWriteDatabase(Database):
        def _writer(self, df, table):
            return super()._writer(df.filter("delay IS NULL"), table)

    database.replace(create_df(spark, DELAYS, []), "incomplete")
    with pytest.raises(RuntimeError, match="did not take every row"):
        PartialWriteDatabase(spark, database.url).replace(
            create_df(spark, DELAYS, ROWS), "incomplete"
        )
    assert database.read("incomplete").isEmpty()


def test_failed_replace_preserves_existing_rows(spark, database):
    database.replace(create_df(spark, "n int", [(1,)]), "guarded")
    with pytest.raises(Exception, match="range"):
        database.replace(create_df(spark, "n long", [(2**40,)]), "guarded")
    assert_same_rows(database.read("guarded"), [(1,)])

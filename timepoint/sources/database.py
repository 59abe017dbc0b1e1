"""Read and write SQL database tables over JDBC.

Local timestamps are transferred as strings with second precision and cast inside the
database. Otherwise JDBC would apply the time zone of whichever machine holds the connection.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from timepoint.session import is_local
from timepoint.sources.location import HadoopPath
from timepoint.sources.scratch import ScratchDir
from timepoint.tables import LONG, struct_of

_JDBC_TIMESTAMP = 93

# Each staged row is tagged with its partition ID and the ID of the task attempt that wrote it.
_TASK_ATTEMPT_SCHEMA = struct_of(upload_part=LONG, upload_attempt=LONG)


class _TimeCasts(NamedTuple):
    to_text: str
    from_text: str


_STANDARD_CASTS = _TimeCasts("CAST({0} AS CHAR(19))", "CAST({0} AS {kind})")
# In Derby, the standard casts apply the database host's time zone.
_DERBY_CASTS = _TimeCasts(
    "CHAR(DATE({0})) || 'T' || CHAR(TIME({0}))", "TIMESTAMP(CAST({0} AS CHAR(19)))"
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds driver options such as the user and password."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-process Derby database for testing in local mode."""
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; name a JDBC URL"
            )
        folder = HadoopPath(spark, ScratchDir(spark).path).absolute_path()
        # The database is deleted when the application exits, so skip syncing to disk.
        settings = {
            "stream.error.file": f"{folder}/derby.log",
            "system.durability": "test",
        }
        for name, value in settings.items():
            spark._jvm.System.setProperty(f"derby.{name}", value)
        return cls(spark, f"jdbc:derby:{folder}/database;create=true", connections=1)

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite a table with ``rows``, creating it if it doesn't exist.

        Readers see the old rows until a single transaction replaces them. ``rows`` is evaluated
        more than once, so it should come from a materialized table.
        """
        self._load(rows, table, keep_rows=False)

    def append(self, rows: DataFrame, table: str) -> None:
        """Like :meth:`replace`, but keep the table's existing rows."""
        self._load(rows, table, keep_rows=True)

    def append_missing(self, rows: DataFrame, table: str, date_col: str) -> None:
        """Append only the rows whose ``date_col`` value is not yet in the table."""
        self._create(rows, table)
        with self._connection() as connection:
            quoted_col = next(
                column.quoted
                for column in _describe_columns(connection, table)
                if column.name == date_col
            )
        existing_dates = [
            value
            for (value,) in self.query(f"SELECT DISTINCT {quoted_col} FROM {table}")
            .dropna()
            .collect()
        ]
        self.append(rows.filter(~col(date_col).isin(existing_dates)), table)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names a date or numeric partition column."""
        return self.query(f"SELECT * FROM {table}", split_by)

    def query(self, statement: str, split_by: str | None = None) -> DataFrame:
        """Run a SQL query in the database and return the result as a DataFrame."""
        subquery = f"({statement}) given"
        with self._connection() as connection:
            columns = _describe_columns(connection, subquery)
        select_list = ", ".join(
            f"{c.converted(self._casts.to_text)} AS {c.quoted}" for c in columns
        )
        reader = self._reader(f"SELECT {select_list} FROM {subquery}")
        if split_by is not None and self.connections > 1:
            quoted_col = next(
                column.quoted for column in columns if column.name == split_by
            )
            bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {subquery}"
            lower_bound, upper_bound = self._reader(bounds_query).load().first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        timestamp_cols = [column.name for column in columns if column.is_time]
        return reader.load().withColumns(
            {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
        )

    @property
    def _casts(self) -> _TimeCasts:
        return _DERBY_CASTS if self.url.startswith("jdbc:derby:") else _STANDARD_CASTS

    def _create(self, rows: DataFrame, table: str) -> None:
        self._writer(rows.limit(0), table).mode("ignore").save()

    def _load(self, rows: DataFrame, table: str, keep_rows: bool) -> None:
        self._create(rows, table)
        timestamp_cols = [
            name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
        ]
        upload_df = rows.withColumns(
            {name: col(name).cast("string") for name in timestamp_cols}
        )
        with self._uploaded(
            upload_df, table
        ) as staging_source, self._connection() as connection:
            columns = [
                c
                for c in _describe_columns(connection, table)
                if c.name in rows.columns
            ]
            column_list = ", ".join(column.quoted for column in columns)
            select_list = ", ".join(
                column.converted(self._casts.from_text) for column in columns
            )
            if not keep_rows:
                _execute(connection, f"DELETE FROM {table}")
            _execute(
                connection,
                f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_source}",
            )

    @contextmanager
    def _uploaded(self, rows: DataFrame, table: str) -> Iterator[str]:
        """Write a temporary staging table and yield its name with a SQL filter that selects each row exactly once.

        A task lost just after committing is retried, and a slow one may run speculatively. Only the attempt with
        the most rows is kept for each partition, so a duplicate attempt costs only the extra staged rows.
        """
        staging_table = f"{table}_upload_{uuid.uuid4().hex[:8]}"
        tagged_df = _with_task_attempt(rows.coalesce(self.connections))
        self._writer(tagged_df.limit(0), staging_table).save()
        try:
            self._writer(tagged_df, staging_table).mode("append").save()
            with self._connection() as connection:
                partition_col, attempt_col = (
                    column.quoted
                    for column in _describe_columns(connection, staging_table)[
                        -len(_TASK_ATTEMPT_SCHEMA) :
                    ]
                )
            counts_reader = self._reader(
                f"SELECT COUNT(*) AS sent, {partition_col}, {attempt_col} FROM {staging_table} GROUP BY {partition_col}, {attempt_col}"
            )
            best_attempts = {
                partition_id: (count, attempt_id)
                for count, partition_id, attempt_id in sorted(
                    counts_reader.load().collect()
                )
            }
            if sum(count for count, _ in best_attempts.values()) != rows.count():
                raise RuntimeError(
                    f"the database did not take every row for {table}, which is left as it was"
                )
            attempt_ids = ", ".join(
                str(attempt_id) for _, attempt_id in best_attempts.values()
            )
            yield (
                f"{staging_table} WHERE {attempt_col} IN ({attempt_ids})"
                if best_attempts
                else staging_table
            )
        finally:
            with self._connection() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a connection whose statements run in a single transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _reader(self, statement: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url,
            dbtable=f"({statement}) fetched",
            fetchsize=self.batch_rows,
            **self.properties,
        )

    def _writer(self, rows: DataFrame, table: str) -> DataFrameWriter:
        return rows.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            batchsize=self.batch_rows,
            numPartitions=self.connections,
            **self.properties,
        )


@dataclass(frozen=True)
class _SqlColumn:
    """Column metadata reported by the database."""

    name: str
    quoted: str
    type_name: str
    is_time: bool

    def converted(self, template: str) -> str:
        return (
            template.format(self.quoted, kind=self.type_name)
            if self.is_time
            else self.quoted
        )


def _with_task_attempt(rows: DataFrame) -> DataFrame:
    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        for batch in batches:
            id_arrays = (
                pa.repeat(value, len(batch))
                for value in (context.partitionId(), context.taskAttemptId())
            )
            yield pa.record_batch([*batch.columns, *id_arrays], output_schema.names)

    output_schema = StructType([*rows.schema, *_TASK_ATTEMPT_SCHEMA]).toNullable()
    return rows.mapInArrow(tag_batches, output_schema)


def _describe_columns(connection: Any, source: str) -> list[_SqlColumn]:
    quote = connection.getMetaData().getIdentifierQuoteString()
    with closing(connection.createStatement()) as statement:
        metadata = statement.executeQuery(
            f"SELECT * FROM {source} WHERE 1 = 0"
        ).getMetaData()
        return [
            _SqlColumn(
                name=metadata.getColumnLabel(index),
                quoted=quote
                + metadata.getColumnLabel(index).replace(quote, quote * 2)
                + quote,
                type_name=metadata.getColumnTypeName(index),
                is_time=metadata.getColumnType(index) == _JDBC_TIMESTAMP,
            )
            for index in range(1, metadata.getColumnCount() + 1)
        ]


def _execute(connection: Any, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.execute(sql)

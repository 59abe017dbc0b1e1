"""Shared fixtures for the Spark session, input directories and cached query results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.odd_tables import write_edge_case_tables
from timepoint.plans.catalog import named_queries
from timepoint.session import start_session
from timepoint.sources.warehouse import Warehouse

# Results must not depend on the session or system time zone. This zone has a large offset from
# Tokyo and a DST gap on 2024-03-10, in the middle of the test data's date range.
NON_DEFAULT_TIME_ZONE = "America/New_York"


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    items.sort(key=_uses_query_results)


def _uses_query_results(item):
    return hasattr(item, "callspec") and "tables" in item.callspec.params


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    jvm_startup_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": f"-Duser.timezone={NON_DEFAULT_TIME_ZONE} {jvm_startup_options}",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": NON_DEFAULT_TIME_ZONE,
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input directories by dataset name: two realistic datasets and a small one of valid edge cases."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "odd": str(edge_case_dir),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request, spark, folders):
    """Precompute the query results needed by the selected tests in background threads.

    A test opts in by being parametrized with ``tables``. If it also has a ``name`` parameter, that
    query is submitted; otherwise, all of its module's ``QUERIES`` are.
    """
    with ThreadPoolExecutor(4) as pool:
        cache = QueryResultCache(spark, folders, pool)
        for item in filter(_uses_query_results, request.session.items):
            params = item.callspec.params
            cache.start(
                [params["name"]] if "name" in params else item.module.QUERIES,
                params["tables"],
            )
        yield cache
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


class QueryResultCache:
    """Run named queries concurrently, once per dataset, and cache the results as Arrow tables."""

    def __init__(self, spark, folders, pool):
        self._spark = spark
        self._folders = folders
        self._pool = pool
        self._queries = named_queries()
        self._started = {}

    def start(self, query_names, dataset):
        for query_name in query_names:
            if (query_name, dataset) not in self._started:
                self._started[query_name, dataset] = self._pool.submit(
                    self._compute, query_name, dataset
                )

    def get(self, query_name, dataset):
        self.start([query_name], dataset)
        return self._started[query_name, dataset].result()

    def _compute(self, query_name, dataset):
        return self._queries[query_name](self._spark, self._folders[dataset]).toArrow()

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from farehouse.operators import skew
from farehouse.session import configure
from tests import rows
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(settings, monkeypatch):
    """Force skew-handling plans on small data by disabling auto-broadcast joins and sampling every row."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 3)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="module")
def run_side_by_side(request):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle.

    Tests must be parametrised by ``name``. Each test reads its result or exception from the returned futures.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_queries(
        queries: dict, session: SparkSession, folder: str
    ) -> dict[str, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(
                    lambda query: query(session, folder).toArrow(), queries[name]
                )
                for name in names
            }

    return run_queries


@pytest.fixture(scope="session")
def unruly_folder(tmp_path_factory) -> str:
    return rows.write_folder(
        tmp_path_factory.mktemp("unruly"), **rows.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return rows.write_folder(
        tmp_path_factory.mktemp("empty"), providers=[], airports=[]
    )


@pytest.fixture(params=["delivered", "unruly at scale"])
def folder(request) -> str:
    """Provide either a real data folder or one with edge cases and hot keys that runs with large-table plans."""
    if request.param == "delivered":
        return data_folder("sf0.001")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("unruly_folder")

"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kithstar.session import BROADCAST_ROWS_KEY, HUB_SIZE_KEY, build_session
from tests.support.answers import QueryResult, run_query
from tests.support.datasets import make_edge_case_tables, write_dataset

# Force the large-scale code paths on small data: shard lists and disable broadcasts. The time
# zone is far from UTC to expose date logic that depends on the session time zone.
_LARGE_SCALE_CONF = {
    HUB_SIZE_KEY: "8",
    BROADCAST_ROWS_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(_LARGE_SCALE_CONF)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict]:
    """Submit each (query, dataset) pair that the selected tests need and yield the futures.

    The edge-case dataset runs with the large-scale settings.
    """
    cases = [
        item.callspec.params["answer"]
        for item in request.session.items
        if _uses_query_results(item)
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    futures: dict[tuple[str, str], Future] = {}
    for name, dataset in dict.fromkeys(cases):
        settings = _LARGE_SCALE_CONF if dataset == "awkward_data" else {}
        data_dir = request.getfixturevalue(dataset)
        futures[name, dataset] = pool.submit(run_query, spark, name, data_dir, settings)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request: pytest.FixtureRequest, started_queries: dict) -> QueryResult:
    return started_queries[request.param].result()


def _uses_query_results(item: pytest.Item) -> bool:
    return "started_queries" in item.fixturenames

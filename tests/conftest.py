from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adtally.session import build_session
from adtally.sources.scratch import ScratchDir
from tests.builders import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def _running() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def ahead(request: pytest.FixtureRequest, _running: tuple) -> Callable:
    """Run parametrized test cases concurrently: ``ahead(func)`` returns ``func(**params)`` for the current case.

    Small Spark jobs spend most of their time waiting, so the first case submits all selected cases to a thread pool.
    """
    pool, futures = _running

    def get_result(func: Callable) -> object:
        if request.node.nodeid not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {
                    case.nodeid: pool.submit(func, **case.callspec.params)
                    for case in cases
                }
            )
        return futures[request.node.nodeid].result()

    return get_result

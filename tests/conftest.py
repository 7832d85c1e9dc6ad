from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelmill.session import build_session
from tests.support.market import write_edge_case_market


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to check the queries on",
    )
    parser.addoption(
        "--all-inputs",
        action="store_true",
        help="check every query on odd and on empty tables too",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting to test under",
    )


@pytest.fixture(scope="session")
def spark(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        **dict(setting.split("=", 1) for setting in request.config.getoption("--conf")),
    }
    # Retry a failed task once, since a cluster would also retry it.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[dict], None]:
    """Return a function that overrides Spark session config for the duration of the test."""

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
            spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd_market"))

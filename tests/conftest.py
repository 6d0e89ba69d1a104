import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sessionlens.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "sessionlens-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving time exposes any step that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    previous = {}

    def override_settings(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            previous.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in previous.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings) -> None:
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large tables."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )

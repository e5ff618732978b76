"""Shared fixtures for the Spark session and dataset directories."""

import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from rollbook.schemas import DATASET_SCHEMAS
from rollbook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import CLUSTER_LIKE_SETTINGS, write_dataset

# Pickle by value so that stub services defined in the tests are available on the Python workers.
cloudpickle.register_pickle_by_value(sys.modules["tests"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Servers often have no UTF-8 locale, and results must not depend on one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    with build_session(settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASET_SCHEMAS, [])
    )

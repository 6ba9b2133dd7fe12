from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.sources.store import TableStore
from starloom.sources.tables import Tables, parquet_tables
from tests import odd_shop
from tests.support import FORCE_SHUFFLE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            # The tests run thousands of tiny jobs, for which the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a zone with daylight saving time to expose any accidental conversion of the shop's local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over three source datasets: realistic, edge-case and empty."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_tables(spark: SparkSession, odd_dir: str) -> Tables:
    return parquet_tables(spark, odd_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Plan queries as on a large cluster: no automatic broadcast joins and no single-task shuffles."""
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(params=["compact", "spread_out"])
def any_layout(request: pytest.FixtureRequest) -> None:
    if request.param == "spread_out":
        request.getfixturevalue("spread_out")

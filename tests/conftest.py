from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matchmart.session import (
    MAX_GROUP_ROWS,
    SMALL_INPUT_BYTES,
    build_session,
    configure_session,
)
from matchmart.storage.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Disable the JVM's optimising JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "Europe/London",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def storing(spark: SparkSession) -> SparkSession:
    """Return a session that treats all input as large, so it uses the same query plans as on a cluster."""
    session = configure_session(spark.newSession())
    session.conf.set(SMALL_INPUT_BYTES, -1)
    return session


@pytest.fixture(scope="session")
def splitting(spark: SparkSession) -> SparkSession:
    """Return a session that treats all input as large and any group of more than three rows as skewed."""
    session = configure_session(spark.newSession())
    session.conf.set(SMALL_INPUT_BYTES, -1)
    session.conf.set(MAX_GROUP_ROWS, 3)
    return session


@pytest.fixture(params=["spark", "splitting"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from daymill.plans.warehouse import Warehouse
from daymill.session import build_session, settings, make_unique_name
from daymill.sources.tables import create_scratch_namespace
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        # Four cores, with one retry per failed task.
        "local[4,2]",
        {
            "spark.driver.memory": "3g",
            # The suite runs thousands of tiny jobs, which are fastest with the JVM's C1 compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # A large, half-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, small_tables) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir, like=small_tables)
    return str(data_dir)


@pytest.fixture
def namespace(spark) -> str:
    return create_scratch_namespace(spark, "test")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, make_unique_name("test"), str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Lower the thresholds so that small inputs exercise the code paths for large and skewed data."""
    thresholds = {
        "spark.daymill.hotKeyRows": 3,
        "spark.daymill.taskBytes": 2000,
        "spark.daymill.taskRows": 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def at_either_scale(request) -> None:
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import LOW_THRESHOLD_CONF
from txnrisk.deployment import Deployment
from txnrisk.schemas import TABLES
from txnrisk.session import build_session, overridden


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = build_session(
        "txnrisk-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def fine_grained(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LOW_THRESHOLD_CONF):
        yield


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLES}
    )


@pytest.fixture(params=["stored", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the stored tables with default settings, then the edge-case tables with every hot key split."""
    if request.param == "stored":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("fine_grained")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def deployment(spark: SparkSession, tmp_path) -> Deployment:
    return Deployment(spark, str(tmp_path / "deployment"))

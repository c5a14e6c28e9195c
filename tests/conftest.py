import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starsift.operators.lookup import BROADCAST_LIMIT_KEY
from starsift.session import build_session
from tests import odd_tables
from tests.support import override_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset large enough to hit the vocabulary cap and measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with (
        override_conf(spark, BROADCAST_LIMIT_KEY, "-1"),
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield

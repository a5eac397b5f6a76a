import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spotgrid.schemas import TABLE_SCHEMAS
from spotgrid.session import create_local_session
from spotgrid.settings import (
    BROADCAST_BYTES,
    MATCHES_PER_ROW,
    ROWS_PER_BUCKET,
    ROWS_PER_GROUP,
)
from tests.builders import session_settings, write_tables


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone with DST, since results must not depend on the session time zone."""
    settings = {"spark.sql.session.timeZone": "Europe/Madrid", "spark.log.level": "OFF"}
    return create_local_session(cores=4, memory="4g", settings=settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Force large-scale query plans on small data: no broadcasts, most keys treated as hot, multiple buckets."""
    limits = {
        BROADCAST_BYTES.key: "0",
        ROWS_PER_GROUP.key: "3",
        MATCHES_PER_ROW.key: "2",
        ROWS_PER_BUCKET.key: "3",
    }
    with session_settings(
        spark, limits | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield

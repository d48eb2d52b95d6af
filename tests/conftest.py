import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import write_tables
from vigilog.plans.workspace import Workspace
from vigilog.session import map_concurrently, start_session

# Disable broadcast joins and partition coalescing so small test data exercises the same code paths as large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.buffer.pageSize": "2m",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def settings_changed(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with settings_changed(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    with settings_changed(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def assert_matches_everywhere(spark, sample_dir, awkward_dir, empty_dir) -> Callable:
    """Compare a query with its reference SQL on the sample, edge-case (with salted joins) and empty tables."""
    salted_session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        salted_session.conf.set(name, value)
    sessions = {
        sample_dir: spark,
        awkward_dir: salted_session,
        empty_dir: spark.newSession(),
    }

    def check_query(query: Callable, sql: str) -> None:
        def compare_and_count(data_dir: str) -> int:
            return assert_matches_sql(
                query(sessions[data_dir], data_dir), sql, data_dir
            )

        sample_count, edge_case_count, _ = map_concurrently(
            spark, compare_and_count, sessions
        )
        assert (
            sample_count and edge_case_count
        ), "a comparison of empty results proves little"

    return check_query

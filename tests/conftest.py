"""Shared fixtures: a single Spark session, the sample dataset, and an edge-case dataset."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from claimloom.session import build_session
from claimloom.sources.jdbc import Database
from tests.awkward_data import generate_edge_case_tables, write_tables

# Each Hypothesis example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "claimloom tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Results must not depend on the time zone, so use a non-UTC one with a DST transition in the data's range.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir, generate_edge_case_tables(seed=1))
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(tmp_path) -> Database:
    """Return an empty in-memory Derby database that requires no server."""
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true")

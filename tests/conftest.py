"""Fixtures that the tests share. ``TEST_DATA_DIR`` must name the folder that holds sf0.001 and sf0.01."""

import os
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from fenceline.session import build_session
from fenceline.sources.workspace import create_local_df
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_sources

# Every Hypothesis example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from rows and a DDL schema."""
    return partial(create_local_df, spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_values = {}

    def set_conf(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def no_success_markers(configure):
    """Simulate a cluster whose output committer does not write ``_SUCCESS`` markers."""
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def _get_sample_source_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_sources() -> str:
    return _get_sample_source_dir("sf0.001")


@pytest.fixture(scope="session")
def typical_sources() -> str:
    return _get_sample_source_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))

"""Shared Spark session and input directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from holdfast import build_session
from tests.awkward import make_edge_case_tables
from tests.support import get_physical_plan, planned_for_scale, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn600m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with planned_for_scale(spark):
        yield


@pytest.fixture
def executed_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the physical plan of every DataFrame that the test collects or checkpoints."""
    plans: list[str] = []
    dataframe_cls = type(spark.range(1))

    def with_plan_recording(action):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_recording(getattr(dataframe_cls, name))
        )
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})

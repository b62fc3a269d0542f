import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stallwatch import session
from stallwatch.operators.skew import HOT_KEY_SETTING
from stallwatch.plans.workspace import Workspace
from stallwatch.queries import shared
from tests import building

# Force the hot-key and non-broadcast join code paths on small tables.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    spark_session = (
        session.session_builder("stallwatch-tests")
        .master("local[8]")
        .config(map=settings)
        .getOrCreate()
    )
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables with ties, nulls, duplicates and skew toward one series."""
    return building.write_inputs(
        tmp_path_factory.mktemp("awkward"), **building.make_dirty_inputs()
    )


@pytest.fixture(scope="session")
def trained(spark: SparkSession, medium_dir: str) -> Workspace:
    """Workspace for the medium dataset, with all three models trained using default settings."""
    workspace = shared.get_workspace(spark, medium_dir)
    session.run_concurrently(
        spark,
        lambda step: step(),
        [workspace.boosted_trees, workspace.forest, workspace.network],
    )
    return workspace


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session.override_conf(spark, LARGE_SCALE_SETTINGS):
        yield

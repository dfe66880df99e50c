import os
from dataclasses import replace
from pathlib import Path

import pytest

from staycast.session import build_session
from staycast.settings import Hyperparameters, Settings
from staycast.sources.location import Location
from staycast.warehouse import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def quick_settings() -> Settings:
    """Return fast training settings for pipeline tests. Default model quality is tested elsewhere."""
    return replace(
        Settings.load(),
        parameters=Hyperparameters(eta=0.3, n_estimators=4, max_depth=2),
    )


@pytest.fixture
def warehouse(spark, tmp_path, quick_settings) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), quick_settings)


@pytest.fixture
def fresh_warehouse(warehouse, monkeypatch) -> Warehouse:
    """Patch `Warehouse.fresh` to return the test warehouse, so tests can inspect query output."""
    monkeypatch.setattr(Warehouse, "fresh", lambda spark: warehouse)
    return warehouse

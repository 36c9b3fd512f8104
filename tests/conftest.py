import shutil
from urllib.parse import urlparse

import pytest

from starloom.runtime.scratch import CHECKPOINT_SETTING
from starloom.sources.tables import Sources
from starloom.warehouse.refresh import refresh
from starloom.warehouse.store import RANGE_ROWS_SETTING
from starloom.warehouse.tables import Warehouse
from tests.shop import make_edge_case_shop
from tests.support import LARGE_SCALE_SETTINGS, settings, start_spark, write_sources


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Small source tables that cover many edge cases."""
    return Sources(
        spark, write_sources(tmp_path_factory.mktemp("shop"), make_edge_case_shop())
    )


@pytest.fixture(scope="session")
def loaded(spark, shop, tmp_path_factory):
    """A warehouse loaded from the `shop` sources. Tests must treat it as read-only."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(shop, warehouse)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def loaded_copy(spark, loaded, tmp_path):
    """A writable per-test copy of the `loaded` warehouse."""
    return Warehouse(
        spark, str(shutil.copytree(urlparse(loaded.location).path, tmp_path / "copy"))
    )


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), tables)
    )


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def small_ranges(spark):
    with settings(spark, {RANGE_ROWS_SETTING: 25}):
        yield


@pytest.fixture
def scratch_root(spark, tmp_path, monkeypatch):
    """An isolated per-test checkpoint directory."""
    root = tmp_path / "scratch"
    original_get = spark.conf.get
    overrides = {CHECKPOINT_SETTING: str(root)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *default: overrides.get(name) or original_get(name, *default),
    )
    return root

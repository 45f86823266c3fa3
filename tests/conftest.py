import os

import pytest

from shelfcast import settings
from shelfcast.session import build_session
from shelfcast.sources.scratch import CHECKPOINT_SETTING
from shelfcast.sources.store import Store
from tests import awkward_tables
from tests.helpers import session_with_settings

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Jobs on tiny tables finish long before the JVM's optimising JIT compiler would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}

# Thresholds low enough that even tiny tables exercise the code paths for oversized products, lookups and models.
LOW_THRESHOLD_SETTINGS = {
    settings.MAX_SERIES_ROWS.key: 60,
    settings.MAX_BROADCAST_BYTES.key: 0,
    settings.MAX_BROADCAST_NODES.key: 0,
    settings.MAX_SCORING_ROWS.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        key: str(tmp_path_factory.mktemp("shared"))
        for key in (CHECKPOINT_SETTING, "spark.sql.warehouse.dir")
    }
    session = build_session("local[*]", LOCAL_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    return session_with_settings(spark, LOW_THRESHOLD_SETTINGS)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["small", "awkward", "oversized", "empty"])
def scenario(request):
    """Return a session and data directory for regular, edge-case (default and low thresholds) and empty tables."""
    fixture_names = (
        ("cramped_spark", "awkward_dir")
        if request.param == "oversized"
        else ("spark", f"{request.param}_dir")
    )
    return tuple(map(request.getfixturevalue, fixture_names))


@pytest.fixture
def tables_dir(tmp_path_factory):
    """Return a factory that writes tables to a new directory. Omitted tables are empty and omitted columns are null."""
    return lambda **tables: awkward_tables.write(
        tmp_path_factory.mktemp("tables"), **tables
    )


@pytest.fixture
def store(spark, tmp_path_factory):
    return Store(spark, str(tmp_path_factory.mktemp("store")))

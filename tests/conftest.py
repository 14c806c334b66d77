import os
from pathlib import Path

import pytest

from provider_atlas.session import build_session
from provider_atlas.storage.warehouse import Warehouse
from tests import samples

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test, restoring it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def several_partitions(setting):
    """Prevent AQE from coalescing the shuffle partitions of a small input into one."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(setting, monkeypatch):
    """Disable broadcast joins for lookups and lower the hot key threshold to three rows."""
    monkeypatch.setattr("provider_atlas.operators.lookup.MIN_HOT_ROWS", 3)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("odd"), **samples.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))

import os

import pytest

from tests.awkward import write_edge_case_snapshot
from tests.support import SNAPSHOT_TABLES, create_snapshot_warehouse, write_parquet
from wattloom.session import build_session
from wattloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a UTC+05:45 time zone to catch hours or dates that are computed in local time.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Hundreds of tiny query plans would fill the JVM code cache and are too short-lived for full JIT optimisation.
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=vfork"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unaided_spark(spark):
    """Return a session with automatic broadcast joins disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for spec in SNAPSHOT_TABLES:
        write_parquet(snapshot_dir / f"{spec.name}.parquet", spec, [])
    return str(snapshot_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def stocked(spark, tmp_path, awkward_dir):
    """Return a warehouse seeded with the edge-case snapshot."""
    return create_snapshot_warehouse(spark, tmp_path / "stocked", awkward_dir)

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quarterbook.notices import REPORTS_SETTING
from quarterbook.storage import Location
from tests import awkward
from tests.support import SimulatedCrash, write_archive

# Compiling and explaining plans dominates runtime on tiny inputs. These settings do not affect plans.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """A realistic archive of about 20,000 ledger rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    """A small archive with many edge-case values, ties and duplicates."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive(request) -> str:
    """Parametrize a test over all three archives."""
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def tiny_splits(configure):
    """Read all but the smallest files as multiple input splits to simulate large files."""
    configure("spark.sql.files.maxPartitionBytes", 512)
    configure("spark.sql.files.maxPartitionNum", 16)


@pytest.fixture
def stored_report(spark, configure, tmp_path_factory):
    """Return a function that reads a named report written by this test's jobs."""
    reports_dir = tmp_path_factory.mktemp("reports")
    configure(REPORTS_SETTING, str(reports_dir))
    return lambda name: spark.read.parquet(*map(str, reports_dir.glob(f"{name}/*")))


@pytest.fixture
def stopped_at_move(monkeypatch):
    """Return a context manager that injects a crash before the nth rename and asserts it occurs."""

    @contextmanager
    def crash_before_move(move_number: int):
        original_move = Location.move_to
        call_counter = count(1)

        def move_or_crash(source, target):
            if next(call_counter) == move_number:
                raise SimulatedCrash
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Location, "move_to", move_or_crash)
            yield

    return crash_before_move

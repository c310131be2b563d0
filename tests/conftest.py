"""Shared fixtures: the Spark session, sample datasets and a factory for small test datasets."""

import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cuadre.session import build_session
from cuadre.sources.id_ranges import IDS_PER_RANGE_KEY
from tests.messy_books import write_messy_books
from tests.rows import write_tables

# Force large-scale query plans on small tables: multiple partitions and no broadcast joins.
LARGE_SCALE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    IDS_PER_RANGE_KEY: "200",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with cross joins disabled and a time zone that must not affect results."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "500",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_samples_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a sample dataset with a few thousand orders."""
    return str(_get_samples_dir() / "sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Return the path of a sample dataset with a few hundred orders."""
    return str(_get_samples_dir() / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with many nulls, duplicates, ties and dangling references."""
    return write_messy_books(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def make_books(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes a dataset from rows by table name; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path / "books", **tables)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the session config for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Apply `LARGE_SCALE_CONFIG` for one test."""
    configure(LARGE_SCALE_CONFIG)


@pytest.fixture
def losing_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle outputs."""
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay_seconds = 0.8
        while not stop_event.wait(delay_seconds):
            tracker.removeOutputsOnExecutor("driver")
            delay_seconds *= 1.3

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()

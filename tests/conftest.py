"""Shared test fixtures."""

import os

import pytest

from tests import odd_rows
from tests.support import write_tables
from textscreen.session import create_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a data directory containing the edge-case corpus from ``tests.odd_rows``."""
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        train_records=odd_rows.TRAIN,
        test_records=odd_rows.TEST,
        stop_words=[(word,) for word in odd_rows.STOP_WORDS],
        encoder_vocab=[
            (i, piece, odd_rows.WEIGHTS[i]) for piece, i in odd_rows.PIECES.items()
        ],
    )


@pytest.fixture
def many_partitions(spark):
    """Split even tiny DataFrames into multiple partitions and Arrow batches to mimic large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "5",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)

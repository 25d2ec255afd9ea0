"""Shared fixtures for the Spark session, sample tables and small test stores."""

import itertools
import os
import re
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan, rows, write_store
from tourledger import Store, build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to a sample store with a few thousand bookings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def store_of(tmp_path):
    """Return a factory that writes the given rows to a new store and returns its path."""
    counter = itertools.count()
    return lambda **tables: write_store(tmp_path / f"store{next(counter)}", **tables)


@pytest.fixture
def run(spark, store_of):
    """Return a function that runs a job on the given tables and collects some or all columns."""
    return lambda job, *columns, **tables: rows(
        job(spark, store_of(**tables)), *columns
    )


@pytest.fixture
def output(tmp_path):
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def broadcast_keys(monkeypatch):
    """Return a function that finds broadcast join keys in a DataFrame and prior Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def get_join_keys(df):
        joins = re.findall(
            r"Broadcast\w+Join .*", "\n".join([*plans, get_physical_plan(df)])
        )
        return set(re.findall(r"(\w+)#\d", " ".join(joins)))

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return get_join_keys


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list that captures the physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that simulates a crash by failing the next write to a given table."""

    def inject_failure(table_name):
        original_write = Store._write

        def failing_write(store, name, *args):
            if name == table_name:
                monkeypatch.setattr(Store, "_write", original_write)
                raise OSError(f"stopped before writing {name}")
            return original_write(store, name, *args)

        monkeypatch.setattr(Store, "_write", failing_write)

    return inject_failure


@pytest.fixture
def losing_shuffles(spark):
    """Invalidate all shuffle output up to 20 times to force stage recomputation."""
    spark_env = spark._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def invalidate_shuffle_output():
        for _ in range(20):
            if not stop_event.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = threading.Thread(target=invalidate_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()

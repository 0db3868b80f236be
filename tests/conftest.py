"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparestock.session import build_session
from sparestock.sources.store import Change
from tests.messy import generate_messy_tables
from tests.settings import CLUSTER_PLAN_CONF
from tests.tables import append_source_file, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as 'sf0.01', to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a directory of small two-file tables with nulls, duplicates and conflicting keys."""
    tables = generate_messy_tables(seed=1)
    first_file_rows = {name: rows[::2] for name, rows in tables.items()}
    data_dir = write_tables(tmp_path_factory.mktemp("messy"), **first_file_rows)
    for name, rows in tables.items():
        append_source_file(data_dir, name, rows[1::2][::-1])
    return data_dir


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a function that writes source tables to a new directory; omitted tables are empty."""
    dir_counter = count()
    return lambda **rows: write_tables(tmp_path / f"data-{next(dir_counter)}", **rows)


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(setting) -> None:
    for name, value in CLUSTER_PLAN_CONF.items():
        setting(name, value)


@pytest.fixture
def stop_before_writing(monkeypatch) -> Callable[..., None]:
    """Return a function that makes a table write fail once, after ``after`` successful writes."""

    def inject_failure(table: str, after: int = 0) -> None:
        original_write, attempts = Change._write, count()

        def failing_write(change, name, *args):
            if name == table and next(attempts) == after:
                raise OSError("the job was stopped")
            return original_write(change, name, *args)

        monkeypatch.setattr(Change, "_write", failing_write)

    return inject_failure

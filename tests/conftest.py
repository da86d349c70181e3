"""Shared fixtures: the Spark session, the sample tables, and a copy of them with dirty data."""

import os
from functools import partial
from pathlib import Path

import pytest

from tests.comparing import connect_duckdb
from tests.rough_data import write_empty_tables, write_dirty_tables
from tillhouse.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from tillhouse.session import changed_settings, local_session
from tillhouse.sources.tables import Table

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # Lower the hot-key threshold so small tables exercise the skew handling used at scale.
    MIN_HOT_KEY_ROWS_SETTING: "10",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session(settings=TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Copy of the sf0.001 sample with extra nulls, duplicates, hot keys and missing dimension rows."""
    return write_dirty_tables(samples / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(samples, tmp_path_factory) -> str:
    """Directory with an empty copy of every table."""
    return write_empty_tables(samples / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def database(data_dir):
    """DuckDB connection with views over the tables in ``data_dir``."""
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def settings(spark):
    """Context manager that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large inputs would."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def written_tables(monkeypatch) -> dict[str, Table]:
    """Capture the tables that jobs open, keyed by name, so tests can inspect their output in scratch storage."""
    tables, original_init = {}, Table.__init__

    def capture_table(table: Table, *args) -> None:
        original_init(table, *args)
        tables[table.layout.name] = table

    monkeypatch.setattr(Table, "__init__", capture_table)
    return tables

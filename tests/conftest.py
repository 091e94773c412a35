from __future__ import annotations

from contextlib import contextmanager
from functools import partial

import pytest

from chalkreel.session import build_session
from tests.made_up import write_catalog
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql-warehouse")),
    }
    session = build_session("chalkreel tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def catalog(tmp_path_factory):
    """Write the synthetic catalogue and return its data directory."""
    return write_catalog(tmp_path_factory.mktemp("catalog"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows to a data directory, e.g. ``tables(videos=[{"id": "v1"}])``."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, str]):
        original_values = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.warehouse import messy_tables, write_tables
from waveplan import Namespace, Store
from waveplan.plans.deployment import deploy_migration_plan
from waveplan.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write small input tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def deployed(spark, sample, tmp_path_factory) -> Namespace:
    """Deploy the migration plan for the sample tables and return the target namespace."""
    target = Namespace(spark, str(tmp_path_factory.mktemp("deployed")))
    deploy_migration_plan(spark, sample, target=target)
    return target


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def conf(spark):
    """Yield a function that overrides session config values, and restore the originals after the test."""
    original_values = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

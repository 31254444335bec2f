"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcel_ledger.operators import combine, duplicates, sheet_rows
from parcel_ledger.session import build_session
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # As on a cluster, tasks cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # The suite runs thousands of tiny jobs, so favour fast startup over JIT optimization.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to about 10,000 realistic, dirty raw rows, including in-progress loads."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Return the path to a dataset ten times the sample's size, for statistical quality tests."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> RawStore:
    return RawStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="class")
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: salted keys, many partitions, no broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(combine, "ROWS_PER_PART", 3)
        patch.setattr(duplicates, "FILES_PER_BLOCK", 2)
        patch.setattr(sheet_rows, "BLOCK_BITS", 2)
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
        for name in settings:
            spark.conf.unset(name)

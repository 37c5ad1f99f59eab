"""Shared pytest fixtures for Spark sessions, input data directories and data lakes."""

import os
from pathlib import Path

import pytest

from earnmark import scratch
from earnmark.lake.layout import Lake
from earnmark.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    StoredStep,
    get_physical_plan,
    create_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny plans, so reducing JIT and codegen overhead speeds them up.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session configured to process small inputs as it would terabyte-scale data."""
    return create_session(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input table directories, keyed by dataset name."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stored_steps(monkeypatch) -> list[StoredStep]:
    """Record the intermediate results materialized during a test, in order."""
    steps, original_store = [], scratch._store

    def store_spy(df, path):
        stored_df = original_store(df, path)
        steps.append(
            StoredStep(
                df.columns,
                get_physical_plan(df),
                set(df.inputFiles()),
                set(stored_df.inputFiles()),
            )
        )
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return steps

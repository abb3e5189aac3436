"""Shared fixtures for the Spark session and the shop datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feira import build_session
from tests.support.awkward import awkward_tables, make_in_range_tables
from tests.support.shops import write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _Shops(dict):
    """Dataset paths by name. Only ``usual`` needs TEST_DATA_DIR; its tests are skipped if unset."""

    def __missing__(self, name: str) -> Path:
        pytest.skip(f"the {name} shop lies in TEST_DATA_DIR, which is not set")


@pytest.fixture(scope="session")
def shops(tmp_path_factory: pytest.TempPathFactory) -> dict[str, Path]:
    """Return paths to the realistic (a few thousand orders), edge-case and empty datasets."""
    paths = _Shops(
        awkward=write_shop(tmp_path_factory.mktemp("awkward"), **awkward_tables()),
        bearable=write_shop(
            tmp_path_factory.mktemp("bearable"), **make_in_range_tables()
        ),
        empty=write_shop(tmp_path_factory.mktemp("empty")),
    )
    if "TEST_DATA_DIR" in os.environ:
        paths["usual"] = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return paths

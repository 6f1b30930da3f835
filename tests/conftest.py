"""Shared Spark session and data lake fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartilha.lake import Lake
from cartilha.runtime.session import build_session
from tests import example
from tests.builders import LARGE_INPUT_CONF, settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the session time zone, so use one with a UTC offset and DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Tests are too short for the JVM's optimizing compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "FATAL",
        },
    )


@pytest.fixture(scope="session")
def sample_archives() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample archives")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: once with small-input optimizations and once on the large-input code path."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def empty_lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def archive(tmp_path: Path) -> str:
    """Write the example dataset to an archive that the test can append to."""
    return write_archive(tmp_path / "archive", example.SOURCES)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path, archive: str) -> Lake:
    """Return a lake backed by ``archive`` with no tables built yet."""
    return Lake(spark, str(tmp_path / "lake"), archive)

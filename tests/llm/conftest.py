"""Input data directory fixtures for the predefined queries."""

from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, write_tables


@pytest.fixture(scope="session")
def sample_dir(sample_archives: Path) -> str:
    return str(sample_archives / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        EDGE_CASE_ROWS,
        [(1, 1, 0), (1, 1, 0), (3, None, 1), (None, 0, 0)],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)

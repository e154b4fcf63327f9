import os
from pathlib import Path

import pytest

from tests.builders import write_messy_sources
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillbook tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Source data directory with about ten stores."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Source data directory with about a hundred stores."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory) -> str:
    """Copy of the small dataset with all edge-case rows appended."""
    return write_messy_sources(small_dir, tmp_path_factory.mktemp("messy"))

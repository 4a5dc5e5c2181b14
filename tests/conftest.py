"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests.messy import write_messy_tables
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir)
    return str(data_dir)

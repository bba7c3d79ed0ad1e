import os
from pathlib import Path

import pytest

from tests.made_up import make_dataframe, write_edge_case_tables
from tests.sessions import LARGE_TABLE_SETTINGS, session_settings, start_test_session
from wardledger.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    return start_test_session()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def hospital(spark):
    """Return a factory that builds source tables from dict rows. Omitted columns are null; omitted tables are empty."""
    empty_dfs = {name: make_dataframe(spark, name, []) for name in SCHEMAS}
    return lambda **tables: empty_dfs | {
        name: make_dataframe(spark, name, rows) for name, rows in tables.items()
    }


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs: disable broadcasts and salt hot keys."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield

import pytest

from tests.sessions import session_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")

import os

import pytest

from bylines.operators import joins
from bylines.session import build_session
from bylines.sources.store import Warehouse
from bylines.staging import members, records
from tests.support.awkward import write_edge_case_tables
from tests.support.comparison import SqlBaseline
from tests.support.records import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> SqlBaseline:
    return SqlBaseline(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def sample() -> SqlBaseline:
    return SqlBaseline(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def large() -> SqlBaseline:
    return SqlBaseline(f"{os.environ['TEST_DATA_DIR']}/sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> SqlBaseline:
    return SqlBaseline(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def raw_tables(tmp_path_factory):
    """Provide a factory that writes rows as raw tables in a new directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("raw"), **tables)


@pytest.fixture
def plans_for_large_tables(monkeypatch):
    """Treat every raw table as large enough to use all cores, so that none is repartitioned."""
    monkeypatch.setattr(records, "_cores", lambda raw: 1)


@pytest.fixture
def plans_for_many_keys(monkeypatch):
    """Treat every table with more than one row as too large to broadcast."""
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 1)


@pytest.fixture
def plans_for_many_members(monkeypatch):
    """Treat every members table as too large to inline in the query plan."""
    monkeypatch.setattr(members, "MAX_COMPILED_CHARACTERS", -1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

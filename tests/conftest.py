import os
from pathlib import Path

import pytest

from aislewise.operators import joins
from aislewise.session import build_session, temporary_settings
from aislewise.storage.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    """Return the snapshot directory for end-to-end query tests. Override with TEST_SNAPSHOT."""
    return str(data_root / os.environ.get("TEST_SNAPSHOT", "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


def exhaustive_param(name: str):
    return pytest.param(name, marks=pytest.mark.exhaustive)


@pytest.fixture(params=["odd_dir", "tables_dir", exhaustive_param("empty_dir")])
def any_dir(request) -> str:
    """Parametrize a test over the edge-case, realistic and empty snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=["odd_dir", exhaustive_param("tables_dir"), exhaustive_param("empty_dir")]
)
def load_dir(request) -> str:
    """Like ``any_dir``, for load tests, where brute-force fuzzy matching takes minutes on real data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def large_joins(spark, monkeypatch):
    """Simulate large joins by disabling auto-broadcast and salting any skewed join key."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test twice: with the default join settings and with ``large_joins``."""
    if request.param == "shuffle":
        request.getfixturevalue("large_joins")
    return request.param

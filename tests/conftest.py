import os
from pathlib import Path

import pytest

from cardsift.session import get_session
from cardsift.sources.folders import Folder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still use eight shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table written through `Folder.write_table`."""
    plans, write_table = [], Folder.write_table

    def capture_plan_and_write(folder, name, df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(folder, name, df, *args, **options)

    monkeypatch.setattr(Folder, "write_table", capture_plan_and_write)
    return plans

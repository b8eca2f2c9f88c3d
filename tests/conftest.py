import os
from pathlib import Path
from uuid import uuid4

import pytest

from blotter.queries import all_queries
from blotter.session import get_session
from blotter.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_input_tables
from tests.comparison import to_multiset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset and daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the input tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def new_warehouse(spark, tmp_path):
    def create_warehouse() -> Warehouse:
        name = f"test_{uuid4().hex[:8]}_"
        return Warehouse(spark, str(tmp_path / name), name)

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse()


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given input rows and returns the result as a multiset."""
    return lambda query, **tables: to_multiset(
        all_queries()[query](
            spark, write_input_tables(tmp_path / uuid4().hex, **tables)
        )
    )

import os
from pathlib import Path

import pytest

from gridcast.operators.grouping import HOT_KEY_MIN_ROWS
from gridcast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session that exercises large-scale query plans on small inputs.

    AQE partition coalescing is disabled so that groups span multiple partitions and tasks, and
    the hot key threshold is lowered to 50 rows.
    """
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            HOT_KEY_MIN_ROWS: "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )

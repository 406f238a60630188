import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import settings
from wardflow.operators.ordering import MIN_SLICE_ROWS_SETTING
from wardflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST; results must not depend on the zone."""
    session = build_session(
        "wardflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Disable the C2 JIT compiler: its overhead does not pay off for short queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def standard_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even small groups trigger skew handling."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def few_state_stores(spark):
    """Use fewer shuffle partitions: opening a state store for each dominates small stream runs."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["standard", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the standard dataset and the edge-case dataset with skew handling forced."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")

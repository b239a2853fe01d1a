import os
from pathlib import Path

import pytest

from cloakroom.session import build_session
from cloakroom.sources.sandbox import Sandbox
from tests.support import SMALL_LIMITS, settings
from tests.tables import Tables, write_awkward_tables, write_empty_tables

# Datasets to test the jobs against: subdirectories of TEST_DATA_DIR, or datasets generated here.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "awkward").split(",")
TABLE_SET_WRITERS = {"awkward": write_awkward_tables, "empty": write_empty_tables}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use eight task slots on every machine, and two attempts so tasks retry as on a cluster.
        "local[8,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to catch code that assumes UTC.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def sandbox(spark):
    return Sandbox(spark)


@pytest.fixture
def small_limits(spark):
    """Force large-table plans on small inputs: salting, many ranges and no broadcast joins."""
    with settings(spark, SMALL_LIMITS):
        yield


@pytest.fixture(params=["default_limits", "small_limits"])
def any_limits(request, spark):
    with settings(spark, SMALL_LIMITS if request.param == "small_limits" else {}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=TABLE_SETS)
def tables(request, data_root, tmp_path_factory):
    if request.param not in TABLE_SET_WRITERS:
        return Tables(data_root / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    TABLE_SET_WRITERS[request.param](Tables(data_root / "sf0.001"), folder)
    return Tables(folder)

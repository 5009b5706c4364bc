"""Shared fixtures: the Spark session, the supplied tables and small synthetic edge-case tables."""

import os

import pytest

from seismolake.operators.graph import LOCAL_EDGE_THRESHOLD_SETTING
from seismolake.operators.place_index import build_country_index
from seismolake.operators.sizing import BROADCAST_LIMIT_SETTING
from seismolake.operators.spacetime import SHARD_ROWS_SETTING
from seismolake.session import get_session, overriding
from tests import awkward
from tests.builders import gazetteer


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="class")
def as_if_large(spark):
    """Force the large-data code paths on small inputs: no broadcasts, many slices and shards."""
    settings = {
        BROADCAST_LIMIT_SETTING: 0,
        SHARD_ROWS_SETTING: 16,
        LOCAL_EDGE_THRESHOLD_SETTING: 8,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with overriding(spark, settings):
        yield


@pytest.fixture(scope="session")
def countries(spark):
    """Return a country index that maps points west of the prime meridian to WW, the rest to EE."""
    return build_country_index(
        gazetteer(spark, (1, "EE", 0.0, 90.0), (2, "WW", 0.0, -90.0))
    )


@pytest.fixture
def root(tmp_path):
    """Return an output path that needs escaping in a URI."""
    return str(tmp_path / "the lake")

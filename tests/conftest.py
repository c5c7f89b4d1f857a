import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from geomarts.sources.events import EVENT_SCHEMA, LATE_EVENT_SCHEMA
from geomarts.sources.zones import Zone


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("geomarts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.geomarts.workDir", os.path.join(scratch, "work"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def event(
    event_type="message",
    date="2022-01-01",
    lat=None,
    lon=None,
    message_id=None,
    sender=None,
    to=None,
    text=None,
    datetime=None,
    reaction_from=None,
    reaction_type=None,
    user=None,
    channel=None,
):
    """One event row shaped like the event log (made-up values for tests)."""
    import datetime as dt

    d = dt.date.fromisoformat(date) if isinstance(date, str) else date
    payload = (message_id, sender, to, text, datetime, reaction_from, reaction_type, user, channel)
    return (payload, d, lat, lon, event_type)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def late_df(spark, rows):
    return spark.createDataFrame(rows, LATE_EVENT_SCHEMA)


# Two made-up zones about 111 km apart on the equator, for trail cases.
ZONE_A = Zone(1, "A", 0.0, 0.0, "Australia/Adelaide")
ZONE_B = Zone(2, "B", 0.0, 1.0, None)
TWO_ZONES = (ZONE_A, ZONE_B)

"""The event log: social-network events with an optional position.

Every event carries one ``event`` struct whose fields depend on its type, the
day it is filed under (``date``), a position (``lat``, ``lon``) and its type.
In the store, ``event_type`` is the folder partition, so a reader that asks
for one type reads only that folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.time import parse_event_datetime

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("reaction_from", T.LongType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("user", T.LongType()),
        T.StructField("subscription_channel", T.LongType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", PAYLOAD_SCHEMA),
        T.StructField("date", T.DateType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("event_type", T.StringType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

LATE_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())]
)

MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"


def read_events(
    spark: SparkSession,
    path: str,
    event_type: str | None = None,
    schema: T.StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Read the event log with a declared nested schema.

    ``path`` is either a folder partitioned as ``event_type=<type>/`` (the
    store layout; ``event_type`` then comes from folder names) or Parquet
    files that hold ``event_type`` as a column.  With ``event_type`` given,
    only that type is returned; on the partitioned layout Spark prunes the
    other folders instead of reading them.
    """
    df = spark.read.schema(schema).parquet(path)
    if event_type is not None:
        df = df.where(F.col("event_type") == F.lit(event_type))
    return df


def flatten_events(events: DataFrame) -> DataFrame:
    """Lift payload fields to typed top-level columns.

    Text is passed on unchanged; ``datetime`` is the parsed UTC instant and
    ``datetime_text`` the original text.  ``event.user`` becomes
    ``subscriber`` (a bare ``user`` would clash with SQL's ``user``).
    """
    e = F.col("event")
    return events.select(
        "event_type",
        "date",
        e["message_id"].alias("message_id"),
        e["message_from"].alias("message_from"),
        e["message_to"].alias("message_to"),
        e["message"].alias("message"),
        parse_event_datetime(e["datetime"]).alias("datetime"),
        e["datetime"].alias("datetime_text"),
        e["reaction_from"].alias("reaction_from"),
        e["reaction_type"].alias("reaction_type"),
        e["user"].alias("subscriber"),
        e["subscription_channel"].alias("subscription_channel"),
        "lat",
        "lon",
    )


def message_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Messages that have a sender, located or not, one row per input row.

    Columns: ``message_id, user_id, message_to, date, datetime, lat, lon`` and
    the columns ``keep`` of ``events``.
    The ``event_type`` filter prunes partitions on the store layout.
    """
    e = F.col("event")
    return events.where(
        (F.col("event_type") == F.lit(MESSAGE)) & e["message_from"].isNotNull()
    ).select(
        e["message_id"].alias("message_id"),
        e["message_from"].alias("user_id"),
        e["message_to"].alias("message_to"),
        "date",
        parse_event_datetime(e["datetime"]).alias("datetime"),
        "lat",
        "lon",
        *keep,
    )


def located(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows that carry both coordinates."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def located_events(events: DataFrame) -> DataFrame:
    """Located events of every type, with the payload fields most jobs use."""
    e = F.col("event")
    return located(events).select(
        "event_type",
        "date",
        e["message_id"].alias("message_id"),
        e["message_from"].alias("message_from"),
        e["message_to"].alias("message_to"),
        e["user"].alias("subscriber"),
        e["subscription_channel"].alias("subscription_channel"),
        "lat",
        "lon",
    )


def write_events_by_type(events: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write the event log as Parquet folders partitioned by ``event_type``.

    Fails when ``path`` already exists, so an existing log is never replaced
    by accident.  ``tasks`` spreads the write over that many tasks.
    """
    df = events.select(*EVENT_COLUMNS)
    if tasks is not None:
        df = df.repartition(tasks)
    df.write.mode("errorifexists").partitionBy("event_type").parquet(path)


def repaired_events(events: DataFrame) -> DataFrame:
    """Each event once, filed under the day it happened.

    ``date`` becomes the day of ``event.datetime`` where that text is a valid
    instant.  Rows that are then equal in all columns are one event.
    """
    happened = parse_event_datetime(F.col("event")["datetime"]).cast("date")
    return events.select(*EVENT_COLUMNS).withColumn("date", F.coalesce(happened, "date")).distinct()


def sample_by_message(events: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Reproducible sample keyed by message id.

    A row is kept when its message id is non-null and the first 8 hex digits
    of MD5 of the id's decimal text, read as an unsigned integer, fall below
    ``fraction * 2^32``.  A message, its repeats and the reactions to it share
    the id and so are kept or dropped together.  Other engines can reproduce
    the choice exactly.
    """
    from geomarts.functions.hashing import md5_prefix_u32

    threshold = float(fraction) * 2**32
    key = F.col("event")["message_id"]
    return events.where(key.isNotNull() & (md5_prefix_u32(key) < F.lit(threshold)))


def sample_rows(events: DataFrame, fraction: float = 0.05, seed: int | None = None) -> DataFrame:
    """Independent Bernoulli sample: each row, repeats separately, with ``fraction``."""
    return events.sample(withReplacement=False, fraction=fraction, seed=seed)

"""Checks on the raw event log: bad rows, redeliveries, late filing, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import parse_event_datetime
from geomarts.sources.events import EVENT_COLUMNS, MESSAGE, SUBSCRIPTION

REASONS = ("bad_datetime", "half_located", "out_of_range", "no_sender", "no_subscription_key")


def failed_checks(events: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of checks each row fails (empty when clean).

    * ``bad_datetime``: datetime text present but not a valid instant
      (empty text is bad);
    * ``half_located``: exactly one of ``lat``, ``lon`` is NULL;
    * ``out_of_range``: ``lat`` outside [-90, 90] or ``lon`` outside
      [-180, 180];
    * ``no_sender``: a message without a sender;
    * ``no_subscription_key``: a subscription lacking subscriber or channel.
    """
    e = F.col("event")
    dt = e["datetime"]
    lat, lon = F.col("lat"), F.col("lon")
    checks = [
        F.when(dt.isNotNull() & parse_event_datetime(dt).isNull(), F.lit("bad_datetime")),
        F.when(lat.isNull() != lon.isNull(), F.lit("half_located")),
        F.when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range")),
        F.when((F.col("event_type") == F.lit(MESSAGE)) & e["message_from"].isNull(), F.lit("no_sender")),
        F.when(
            (F.col("event_type") == F.lit(SUBSCRIPTION))
            & (e["user"].isNull() | e["subscription_channel"].isNull()),
            F.lit("no_subscription_key"),
        ),
    ]
    return events.withColumn("reasons", F.array_compact(F.array(*checks)))


def split_bad_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(clean, quarantine)``.

    ``clean`` holds rows that pass every check, unchanged.  ``quarantine``
    has one row per (input row, failed check): ``event_type, date,
    message_id, datetime_text, lat, lon, reason``.
    """
    checked = failed_checks(events)
    clean = checked.where(F.size("reasons") == 0).select(*events.columns)
    quarantine = checked.where(F.size("reasons") > 0).select(
        "event_type",
        "date",
        F.col("event")["message_id"].alias("message_id"),
        F.col("event")["datetime"].alias("datetime_text"),
        "lat",
        "lon",
        F.explode("reasons").alias("reason"),
    )
    return clean, quarantine


def duplicate_report(events: DataFrame) -> DataFrame:
    """Redelivered copies per event type: ``event_type, rows, distinct_rows,
    extra_copies, max_copies``.  Rows are copies when every column matches,
    struct fields one by one and NULLs equal.  Copies are counted with a
    map-side combined aggregation, so a row delivered very many times is
    never gathered in one task."""
    copies = events.groupBy(*[F.col(c) for c in EVENT_COLUMNS]).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("event_type").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_copies"),
        F.max("n").alias("max_copies"),
    )


def late_filing_report(events: DataFrame) -> DataFrame:
    """Events filed under a day other than the UTC day they happened:
    ``event_type, lag_days, events`` for every non-zero lag."""
    instant = parse_event_datetime(F.col("event")["datetime"])
    lag = F.datediff(F.col("date"), F.to_date(instant))
    return (
        events.where(instant.isNotNull())
        .groupBy("event_type", lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("events"))
        .where(F.col("lag_days") != 0)
    )


def unlocated_share(events: DataFrame) -> DataFrame:
    """``event_type, rows, unlocated, half_located, unlocated_share``."""
    lat_null, lon_null = F.col("lat").isNull(), F.col("lon").isNull()
    out = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lat_null | lon_null).alias("unlocated"),
        F.count_if(lat_null != lon_null).alias("half_located"),
    )
    return out.withColumn("unlocated_share", F.col("unlocated") / F.col("rows"))

"""Streaming versions of the zone, city and contact jobs.

The event log is read as a stream of Parquet files.  Every job keeps its
state in the checkpoint folder and writes with exactly-once semantics, so
stopping and restarting it neither loses nor double counts rows.  No
watermark drops late rows: aggregations keep their (time-bounded) state and
revise earlier weeks and hours when late rows arrive.

``run_*`` functions start a query on any source folder and return it; the
``(spark, data_dir)`` jobs run it over ``geo_events`` until all available
files are processed and return the result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.time import hour_start, parse_event_datetime
from geomarts.operators import activity, social, trails
from geomarts.plans.workspace import fresh_dir
from geomarts.sources import tables
from geomarts.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, LATE_EVENT_SCHEMA, MESSAGE
from geomarts.sources.keyed import read_keyed, write_changes
from geomarts.sources.zones import ZoneSet
from geomarts.sources import versioned

FILES_PER_BATCH = 1000


def event_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, schema=EVENT_SCHEMA, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Events arriving as Parquet files in ``folder`` (optionally only files
    whose name matches ``pattern``), at most ``files_per_batch`` in a micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema=EVENT_SCHEMA, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A table of ``data_dir`` as a stream, whether it is one file or a folder of files."""
    path = tables.table_path(data_dir, name)
    if versioned.is_folder(spark, path):
        return event_stream(spark, path, schema=schema, files_per_batch=files_per_batch)
    return event_stream(spark, data_dir, os.path.basename(path), schema, files_per_batch)


def _upsert_into(root: str, keys):
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.upsert(batch, batch_id, root, keys)

    return write


def run_zone_weekly_activity(stream: DataFrame, zones: ZoneSet, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Weekly per-zone counts, updated per micro-batch and upserted into ``out``."""
    counts = activity.zone_period_activity(activity.tagged_events(stream, zones), "week")
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_upsert_into(out, ["week", "zone_id"]))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_current_city(stream: DataFrame, zones: ZoneSet, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each user's current city, in a keyed table: a batch writes only the
    users it changes (read it with ``sources.keyed.read_keyed``).  The state keeps each user's greatest
    message in trail order, so a late row older than the current last
    message changes nothing."""
    msgs = trails.located_messages(stream, zones)
    last = msgs.groupBy("user_id").agg(F.max(F.struct(*trails.MESSAGE_ORDER, "city")).alias("m"))
    current = last.select("user_id", F.col("m.city").alias("act_city"))
    writer = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: write_changes(batch, number, out, ["user_id"]))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_hourly_zone_messages(stream: DataFrame, zones: ZoneSet, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Located messages per zone and UTC hour; late rows revise their hour."""
    from geomarts.operators.zones import tag_nearest_zone

    e = F.col("event")
    rows = stream.where(
        (F.col("event_type") == F.lit(MESSAGE)) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(parse_event_datetime(e["datetime"]).alias("t"), "lat", "lon")
    rows = tag_nearest_zone(rows.where(F.col("t").isNotNull()), zones, columns=("zone_id",))
    counts = rows.groupBy("zone_id", hour_start("t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_upsert_into(out, ["zone_id", "hour_start"]))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_dedup_events(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct event once, at its first arrival."""
    distinct = stream.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_contact_pairs(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each contact pair (both directions) the first time it is seen."""
    pairs = social.contact_pairs(stream).dropDuplicates(["user_left", "user_right"])
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_zone_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per-zone counts kept current as the event log streams in."""
    work = fresh_dir(spark, "stream_zone_weekly")
    src = table_stream(spark, data_dir, "geo_events")
    _run(run_zone_weekly_activity(src, tables.zones(spark, data_dir), os.path.join(work, "out"), os.path.join(work, "chk")))
    return versioned.read_latest(spark, os.path.join(work, "out")).select(
        "week", "zone_id", "messages", "reactions", "subscriptions"
    )


def stream_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current city kept up to date as messages stream in."""
    work = fresh_dir(spark, "stream_current_city")
    src = table_stream(spark, data_dir, "geo_events")
    _run(run_current_city(src, tables.zones(spark, data_dir), os.path.join(work, "out"), os.path.join(work, "chk")))
    return read_keyed(spark, os.path.join(work, "out"), ["user_id"]).select("user_id", "act_city")


def stream_hourly_zone_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per zone and UTC hour, revised as late rows stream in."""
    work = fresh_dir(spark, "stream_hourly")
    src = table_stream(spark, data_dir, "geo_events")
    _run(run_hourly_zone_messages(src, tables.zones(spark, data_dir), os.path.join(work, "out"), os.path.join(work, "chk")))
    return versioned.read_latest(spark, os.path.join(work, "out")).select("zone_id", "hour_start", "messages")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events of the log and the late delivery, each emitted once."""
    work = fresh_dir(spark, "stream_dedup")
    first = table_stream(spark, data_dir, "geo_events")
    late = table_stream(spark, data_dir, "geo_events_late", schema=LATE_EVENT_SCHEMA).select(*EVENT_COLUMNS)
    out = os.path.join(work, "out")
    _run(run_dedup_events(first.unionByName(late), out, os.path.join(work, "chk")))
    return spark.read.schema(EVENT_SCHEMA).parquet(out).select(*EVENT_COLUMNS)


def stream_contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact graph grown as messages stream in."""
    work = fresh_dir(spark, "stream_contacts")
    src = table_stream(spark, data_dir, "geo_events")
    out = os.path.join(work, "out")
    _run(run_contact_pairs(src, out, os.path.join(work, "chk")))
    return spark.read.parquet(out).select("user_left", "user_right")

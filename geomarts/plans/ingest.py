"""Jobs that read, check, sample and stage the event log.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import quality
from geomarts.plans.workspace import fresh_dir
from geomarts.sources import events as ev
from geomarts.sources import tables


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with payload fields as typed top-level columns."""
    return ev.flatten_events(tables.events(spark, data_dir))


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that have a sender, read from the message partition only."""
    return ev.message_events(tables.events(spark, data_dir, event_type=ev.MESSAGE))


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every type that carry both coordinates."""
    return ev.located_events(tables.events(spark, data_dir))


def sample_events(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """A reproducible 5% sample keyed by message id (messages with their reactions)."""
    return ev.sample_by_message(tables.events(spark, data_dir), fraction=fraction)


def write_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as Parquet folders by event type; report rows per type.

    The counts are read back from what was written.
    """
    out = fresh_dir(spark, "events_by_type")
    ev.write_events_by_type(tables.events(spark, data_dir), out)
    written = ev.read_events(spark, out)
    return written.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))


def repair_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log anew by event type, each event once and under its own day; return it as written."""
    out = fresh_dir(spark, "repaired_events")
    ev.write_events_by_type(ev.repaired_events(tables.events(spark, data_dir)), out)
    return ev.read_events(spark, out)


def stage_events_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Stage a 5% Bernoulli sample, partitioned by type over 12 write tasks.

    Refuses to write over an existing path; returns the staged rows.
    """
    out = fresh_dir(spark, "events_sample")
    sample = ev.sample_rows(tables.events(spark, data_dir), fraction=fraction)
    ev.write_events_by_type(sample, out, tasks=12)
    return ev.read_events(spark, out).select(*ev.EVENT_COLUMNS)


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed check of every raw row, with its reason.

    Rows that pass every check are written on unchanged as an event log
    partitioned by type; the rejected rows go to a quarantine table with
    their reasons.  The job returns the quarantine table as written.
    """
    clean, bad = quality.split_bad_events(tables.events(spark, data_dir))
    out = fresh_dir(spark, "quarantine")
    ev.write_events_by_type(clean, os.path.join(out, "clean"))
    bad.write.mode("errorifexists").parquet(os.path.join(out, "rejected"))
    return spark.read.parquet(os.path.join(out, "rejected"))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies in the event log per event type."""
    return quality.duplicate_report(tables.events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events filed under another day than they happened, by type and lag."""
    return quality.late_filing_report(tables.events(spark, data_dir))


def unlocated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events of each type lack coordinates."""
    return quality.unlocated_share(tables.events(spark, data_dir))

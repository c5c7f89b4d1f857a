"""The tables of one data folder: ``geo_events``, ``geo_events_late``, ``geo_cities``.

Each table is one Parquet file or folder named ``<table>.parquet`` inside the
folder given by the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.events import LATE_EVENT_SCHEMA, read_events
from geomarts.sources.zones import ZoneSet, load_zones, read_zone_text


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def events(spark: SparkSession, data_dir: str, event_type: str | None = None) -> DataFrame:
    return read_events(spark, table_path(data_dir, "geo_events"), event_type=event_type)


def late_events(spark: SparkSession, data_dir: str, event_type: str | None = None) -> DataFrame:
    return read_events(
        spark, table_path(data_dir, "geo_events_late"), event_type=event_type, schema=LATE_EVENT_SCHEMA
    )


def zone_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_text(spark, table_path(data_dir, "geo_cities"))


def zones(spark: SparkSession, data_dir: str, strict: bool = True) -> ZoneSet:
    return load_zones(zone_text(spark, data_dir), strict=strict)

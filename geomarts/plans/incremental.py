"""Keeping the event store and the marts current as late deliveries arrive.

A late delivery repeats some events the store already holds and adds new
ones, some of them months back.  ``merge_late_events`` upserts it into the
store.  The users mart and the city history are then refreshed only for the
users the delivery touches: their rows are recomputed from the whole store
and swapped in; everyone else's rows are kept as they are.  The zones mart
is rebuilt from the merged store, because a moved anchor changes counts in
zones and weeks the delivery never mentions.

Each job takes ``(spark, data_dir)``, builds the previous state from
``geo_events``, applies ``geo_events_late`` and returns the result as
written.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import trails
from geomarts.plans import marts
from geomarts.plans.refresh import ZONES_ORDER
from geomarts.plans.workspace import fresh_dir, materialize
from geomarts.sources import store, tables, versioned
from geomarts.sources.events import EVENT_COLUMNS, MESSAGE
from geomarts.sources.marts import read_mart, write_mart
from geomarts.sources.zones import ZoneSet

LATE_BATCH = "late"


def _store_events(spark: SparkSession, root: str) -> DataFrame:
    return store.read_store(spark, root).select(*EVENT_COLUMNS)


def _merged_store(spark: SparkSession, data_dir: str) -> str:
    root = fresh_dir(spark, "event_store")
    store.init_store(tables.events(spark, data_dir), root)
    store.merge_batch(spark, tables.late_events(spark, data_dir), root, LATE_BATCH)
    return root


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event store after upserting the late delivery.

    Every ``geo_events`` row as it is, repeats kept, with ``loaded_at``
    NULL, plus each distinct late row the store did not hold, with its
    earliest ``loaded_at``.  Merging the same batch again changes nothing.
    """
    root = _merged_store(spark, data_dir)
    return store.read_store(spark, root).select(*store.STORE_COLUMNS)


def touched_senders(batch: DataFrame) -> DataFrame:
    """Senders of messages in a delivery: the users whose profile may change."""
    e = F.col("event")
    return (
        batch.where((F.col("event_type") == F.lit(MESSAGE)) & e["message_from"].isNotNull())
        .select(e["message_from"].alias("user_id"))
        .distinct()
    )


def _events_of(events: DataFrame, users: DataFrame) -> DataFrame:
    return events.join(users, events["event"]["message_from"] == users["user_id"], "left_semi")


def update_users_mart(
    previous: DataFrame, all_events: DataFrame, batch: DataFrame, zones: ZoneSet
) -> DataFrame:
    """The users mart after a delivery: touched users recomputed from all
    events, the others kept from ``previous``."""
    touched = materialize(touched_senders(batch), "touched_users")
    fresh = marts.users_mart(_events_of(all_events, touched), zones)
    kept = previous.join(touched, "user_id", "left_anti")
    return kept.unionByName(fresh.select(*marts.USERS_COLUMNS))


def incremental_users_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the users mart up to date after the late delivery.

    The mart is a versioned table: version 1 is built from ``geo_events``;
    the delivery writes version 2 from version 1 with the touched users
    recomputed.  Re-running the update rewrites version 2 the same way.
    """
    zones = tables.zones(spark, data_dir)
    base = tables.events(spark, data_dir, event_type=MESSAGE)
    late = tables.late_events(spark, data_dir, event_type=MESSAGE).select(*EVENT_COLUMNS)
    root = fresh_dir(spark, "users_mart")
    versioned.write_version(marts.users_mart(base, zones), root, 1)
    apply_users_delivery(spark, root, 2, base.unionByName(late), late, zones)
    return versioned.read_latest(spark, root)


def apply_users_delivery(
    spark: SparkSession, root: str, version: int, all_events: DataFrame, batch: DataFrame, zones: ZoneSet
) -> None:
    """Write users-mart version ``version`` after a delivery ``batch``;
    ``all_events`` holds every delivered event including the batch."""
    previous = versioned.read_before(spark, root, version)
    versioned.write_version(update_users_mart(previous, all_events, batch, zones), root, version)


def incremental_zones_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late delivery into the store, then rewrite the zones mart."""
    root = _merged_store(spark, data_dir)
    out = fresh_dir(spark, "zones_mart")
    write_mart(marts.zones_mart(_store_events(spark, root), tables.zones(spark, data_dir)), out, sort_by=ZONES_ORDER)
    return read_mart(spark, out)


HISTORY_COLUMNS = ["user_id", "stay_no", "city", "valid_from", "valid_to", "is_current"]


def city_history(events: DataFrame, zones: ZoneSet) -> DataFrame:
    """Dated stays per user: ``user_id, stay_no, city, valid_from, valid_to,
    is_current`` (``valid_to`` is the next stay's start, NULL for the last)."""
    msgs = trails.located_messages(events, zones)
    stays = trails.city_stays(msgs, order=("message_id", "zone_id"))
    return stays.select(
        "user_id",
        "stay_no",
        "city",
        F.col("start_date").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("next_start").isNull().alias("is_current"),
    )


def user_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each user's dated city history, updated with the late delivery.

    The history is a versioned table built from ``geo_events``; the
    delivery's senders then get their history recomputed from all delivered
    rows and swapped in as the next version, which equals a rebuild from
    everything.
    """
    zones = tables.zones(spark, data_dir)
    base = tables.events(spark, data_dir, event_type=MESSAGE)
    late = tables.late_events(spark, data_dir, event_type=MESSAGE).select(*EVENT_COLUMNS)
    root = fresh_dir(spark, "city_history")
    versioned.write_version(city_history(base, zones), root, 1)
    touched = materialize(touched_senders(late), "touched_users")
    fresh = city_history(_events_of(base.unionByName(late), touched), zones)
    kept = versioned.read_before(spark, root, 2).join(touched, "user_id", "left_anti")
    versioned.write_version(kept.unionByName(fresh), root, 2)
    return versioned.read_latest(spark, root).select(*HISTORY_COLUMNS)

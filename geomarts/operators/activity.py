"""Activity per zone and calendar period.

Events are counted at the finest grain first, ``(month, week, zone_id)``, with
a map-side combined aggregation, and only that small table is windowed to
reach the weekly and monthly totals.  Weeks do not nest in months: a week
that spans two months appears under both, each row carrying the whole
week's counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import month_start, week_start
from geomarts.operators.zones import tag_nearest_zone
from geomarts.sources.events import MESSAGE, REACTION, SUBSCRIPTION
from geomarts.sources.zones import Zone, ZoneSet

ANCHOR_ORDER = ("date", "message_id", "zone_id", "lat", "lon")


def dated_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Located events of every type with ``week`` and ``month``.

    Columns: ``event_type, date, week, month, message_id, message_from, lat,
    lon`` and the columns ``keep`` of ``events``.  Repeats are kept.
    """
    e = F.col("event")
    return events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "event_type",
        "date",
        week_start("date").alias("week"),
        month_start("date").alias("month"),
        e["message_id"].alias("message_id"),
        e["message_from"].alias("message_from"),
        "lat",
        "lon",
        *keep,
    )


def tagged_events(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """``dated_events`` with the ``zone_id`` of their nearest zone."""
    return tag_nearest_zone(dated_events(events), zones, columns=("zone_id",))


def _type_counts(prefix: str = "") -> list:
    return [
        F.count_if(F.col("event_type") == F.lit(MESSAGE)).alias(prefix + "message" + ("" if prefix else "s")),
        F.count_if(F.col("event_type") == F.lit(REACTION)).alias(prefix + "reaction" + ("" if prefix else "s")),
        F.count_if(F.col("event_type") == F.lit(SUBSCRIPTION)).alias(
            prefix + "subscription" + ("" if prefix else "s")
        ),
    ]


def zone_period_activity(tagged: DataFrame, period: str) -> DataFrame:
    """``<period>, zone_id, messages, reactions, subscriptions`` for
    ``period`` in ``"week"`` or ``"month"``."""
    return tagged.groupBy(period, "zone_id").agg(*_type_counts())


def anchor_events(tagged: DataFrame, anchor: str = "last", order: Sequence[str] = ANCHOR_ORDER) -> DataFrame:
    """Each sender's anchor event: their last (or first) located event.

    Columns: ``user_id, date, message_id, zone_id, week, month``.
    """
    fn = {"last": F.max, "first": F.min}[anchor]
    extra = [c for c in ("lat", "lon") if c not in order]
    pick = fn(F.struct(*order, *extra)).alias("a")
    return (
        tagged.where(F.col("message_from").isNotNull())
        .groupBy(F.col("message_from").alias("user_id"))
        .agg(pick)
        .select(
            "user_id",
            F.col("a.date").alias("date"),
            F.col("a.message_id").alias("message_id"),
            F.col("a.zone_id").alias("zone_id"),
            week_start(F.col("a.date")).alias("week"),
            month_start(F.col("a.date")).alias("month"),
        )
    )


def zone_user_counts(anchors: DataFrame) -> DataFrame:
    """Anchors per zone: one row per ``(month, week, zone_id)`` holding an
    anchor, with ``week_user`` over the whole ``(week, zone_id)`` and
    ``month_user`` over the whole ``(month, zone_id)``."""
    g = anchors.groupBy("month", "week", "zone_id").agg(F.count(F.lit(1)).alias("_n"))
    return g.select(
        "month",
        "week",
        "zone_id",
        F.sum("_n").over(Window.partitionBy("week", "zone_id")).alias("week_user"),
        F.sum("_n").over(Window.partitionBy("month", "zone_id")).alias("month_user"),
    )


def zones_mart(tagged: DataFrame, anchor: str = "last", fill_gaps: bool = False) -> DataFrame:
    """Weekly and monthly message, reaction, subscription and user counts.

    One row per observed ``(month, week, zone_id)``.  Type counts are 0 when
    absent.  User counts come from anchors (see ``anchor_events``); by
    default both are NULL on a row whose own ``(month, week, zone_id)`` has no
    anchor.  With ``fill_gaps`` they are the real totals on every row, 0 when
    none.
    """
    g = tagged.groupBy("month", "week", "zone_id").agg(*_type_counts("_"))
    wk = Window.partitionBy("week", "zone_id")
    mo = Window.partitionBy("month", "zone_id")
    counts = g.select(
        "month",
        "week",
        "zone_id",
        *[F.sum("_" + t).over(wk).alias("week_" + t) for t in ("message", "reaction", "subscription")],
        *[F.sum("_" + t).over(mo).alias("month_" + t) for t in ("message", "reaction", "subscription")],
    )
    anchors = anchor_events(tagged, anchor=anchor, order=("date", "message_id", "zone_id"))
    if fill_gaps:
        week_users = anchors.groupBy("week", "zone_id").agg(F.count(F.lit(1)).alias("week_user"))
        month_users = anchors.groupBy("month", "zone_id").agg(F.count(F.lit(1)).alias("month_user"))
        joined = counts.join(week_users, ["week", "zone_id"], "left").join(month_users, ["month", "zone_id"], "left")
        week_user = F.coalesce(F.col("week_user"), F.lit(0)).alias("week_user")
        month_user = F.coalesce(F.col("month_user"), F.lit(0)).alias("month_user")
    else:
        joined = counts.join(zone_user_counts(anchors), ["month", "week", "zone_id"], "left")
        week_user, month_user = F.col("week_user"), F.col("month_user")
    return joined.select(
        "month",
        "week",
        "zone_id",
        F.col("week_message").cast("bigint").alias("week_message"),
        F.col("week_reaction").cast("bigint").alias("week_reaction"),
        F.col("week_subscription").cast("bigint").alias("week_subscription"),
        week_user.cast("bigint").alias("week_user"),
        F.col("month_message").cast("bigint").alias("month_message"),
        F.col("month_reaction").cast("bigint").alias("month_reaction"),
        F.col("month_subscription").cast("bigint").alias("month_subscription"),
        month_user.cast("bigint").alias("month_user"),
    )


def zone_monthly_senders(msgs: DataFrame) -> DataFrame:
    """``month, zone_id, senders, messages`` over located messages with a sender."""
    return msgs.groupBy(month_start("date").alias("month"), "zone_id").agg(
        F.countDistinct("user_id").alias("senders"), F.count(F.lit(1)).alias("messages")
    )


def zone_week_over_week(tagged: DataFrame) -> DataFrame:
    """``zone_id, week, messages, prev_messages, change`` for located messages."""
    weekly = (
        tagged.where(F.col("event_type") == F.lit(MESSAGE))
        .groupBy("zone_id", "week")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    prev = weekly.select(
        "zone_id", F.date_add("week", 7).alias("week"), F.col("messages").alias("prev_messages")
    )
    joined = weekly.join(prev, ["zone_id", "week"], "left")
    prev_n = F.coalesce(F.col("prev_messages"), F.lit(0)).cast("bigint")
    return joined.select("zone_id", "week", "messages", prev_n.alias("prev_messages"), (F.col("messages") - prev_n).alias("change"))

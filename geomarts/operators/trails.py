"""Users' trails of messages through cities: where they are, live and travel.

A message's city is that of its nearest zone.  Trails follow the message
order ``(date, message_id, zone_id, lat, lon)`` with NULLs lowest; the last
message is the greatest.  Picking a user's last or first message is an
aggregation of ``max``/``min`` over a struct of the order keys, which Spark
combines map-side before the shuffle, so even a very busy account costs one
partial row per input partition rather than one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import local_time, micros, week_start
from geomarts.operators.sequence import message_chunks, with_position, with_previous
from geomarts.operators.zones import tag_nearest_zone
from geomarts.plans.workspace import materialize
from geomarts.sources.events import message_events
from geomarts.sources.zones import Zone, ZoneSet

MESSAGE_ORDER = ("date", "message_id", "zone_id", "lat", "lon")
TIMEZONE_PREFIX = "Australia/"
WEEK_MICROS = 7 * 86_400_000_000


def located_messages(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Messages with a sender and both coordinates, tagged with their zone.

    Columns: ``user_id, message_id, message_to, date, datetime, lat, lon,
    zone_id, city, tz``.  Repeats are kept.
    """
    msgs = message_events(events).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return tag_nearest_zone(msgs, zones, columns=("zone_id", "city", "tz"))


def _last(order: Sequence[str], payload: Sequence[str], fn=F.max):
    return fn(F.struct(*[F.col(c) for c in (*order, *payload)]))


def current_city(msgs: DataFrame) -> DataFrame:
    """City of each user's last located message: ``user_id, act_city``.

    ``max_by`` compares only the order keys and carries the city along,
    which is cheaper than ordering whole structs that hold text.
    """
    order = F.struct(*[F.col(c) for c in MESSAGE_ORDER])
    return msgs.groupBy("user_id").agg(F.max_by("city", order).alias("act_city"))


def last_position(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Each sender's last message, located or not, with its zone.

    Order ``(date, message_id, lat, lon)``, NULLs lowest.  If the last message
    lacks a coordinate, position and zone are NULL; earlier positions are not
    used.  Tagging happens after the reduction, once per user.
    """
    msgs = message_events(events)
    last = msgs.groupBy("user_id").agg(
        F.max(F.struct("date", "message_id", "lat", "lon")).alias("m")
    )
    last = last.select(
        "user_id",
        F.col("m.message_id").alias("message_id"),
        F.col("m.date").alias("date"),
        F.when(F.col("m.lon").isNotNull(), F.col("m.lat")).alias("lat"),
        F.when(F.col("m.lat").isNotNull(), F.col("m.lon")).alias("lon"),
    )
    return tag_nearest_zone(last, zones, columns=("zone_id", "city"))


def last_activity(msgs: DataFrame) -> DataFrame:
    """Latest parsed activity instant per user, with that message's zone.

    Ties on the instant go to the last message in order.  Columns:
    ``user_id, time, zone_id, city, tz``.
    """
    timed = msgs.where(F.col("datetime").isNotNull())
    order = F.struct("datetime", *MESSAGE_ORDER)
    pick = F.max_by(F.struct("datetime", "zone_id", "city", "tz"), order).alias("m")
    return timed.groupBy("user_id").agg(pick).select(
        "user_id",
        F.col("m.datetime").alias("time"),
        F.col("m.zone_id").alias("zone_id"),
        F.col("m.city").alias("city"),
        F.col("m.tz").alias("tz"),
    )


def last_activity_time(msgs: DataFrame, prefix: str = TIMEZONE_PREFIX) -> DataFrame:
    """``user_id, time, timezone``: the label is ``prefix`` plus the city of
    the latest activity, whether or not that names a real timezone."""
    la = last_activity(msgs)
    return la.select("user_id", "time", F.concat(F.lit(prefix), F.col("city")).alias("timezone"))


def last_activity_local_time(msgs: DataFrame) -> DataFrame:
    """``user_id, time, zone_id, tz, local_time``: the latest activity on the
    wall clock of its zone's timezone; NULL local time without one."""
    la = last_activity(msgs)
    return la.select("user_id", "time", "zone_id", "tz", local_time("time", "tz").alias("local_time"))


def daily_visits(msgs: DataFrame) -> DataFrame:
    """One row per ``(user_id, date, city)`` with the least non-null message id."""
    return msgs.groupBy("user_id", "date", "city").agg(F.min("message_id").alias("message_id"))


def city_steps(msgs: DataFrame) -> DataFrame:
    """Every change of city along each user's trail, without numbering.

    A message whose city differs from the previous message's city is a
    change; the first message never is.  Columns: ``user_id, date,
    message_id, zone_id, lat, lon, from_city, to_city``.
    """
    trail = msgs.select("user_id", "date", "message_id", "zone_id", "lat", "lon", "city")
    steps = with_previous(trail, key=["user_id"], order=MESSAGE_ORDER, carry=["city"], chunks=message_chunks())
    changes = steps.where(F.col("prev_city").isNotNull() & (F.col("city") != F.col("prev_city")))
    return changes.select(
        "user_id", "date", "message_id", "zone_id", "lat", "lon",
        F.col("prev_city").alias("from_city"), F.col("city").alias("to_city"),
    )


def city_changes(msgs: DataFrame) -> DataFrame:
    """Every change of city along each user's trail, numbered.

    Columns: ``user_id, seq, date, message_id, from_city, to_city, zone_id,
    lat, lon`` where ``seq`` is the 1-based position among the user's
    changes.  Changes are numbered by chunks of the trail, so no task holds
    all changes of a busy user.
    """
    changes = materialize(city_steps(msgs), "city_steps")
    numbered = with_position(changes, key=["user_id"], order=MESSAGE_ORDER, chunks=message_chunks(), name="seq")
    return numbered.select(
        "user_id",
        F.col("seq").cast("int").alias("seq"),
        "date",
        "message_id",
        "from_city",
        "to_city",
        "zone_id",
        "lat",
        "lon",
    )


def travel_history(changes: DataFrame) -> DataFrame:
    """``user_id, travel_count, travel_array``: destinations in order, return
    visits repeated, the starting city left out; users who never moved have
    no row.  Changes are ordered by sorting each user's collected changes on
    their trail keys, so no numbering window is needed."""
    order = [c for c in (*MESSAGE_ORDER, "to_city") if c in changes.columns]
    arr = F.array_sort(F.collect_list(F.struct(*order)))
    return changes.groupBy("user_id").agg(arr.alias("a")).select(
        "user_id",
        F.size("a").cast("bigint").alias("travel_count"),
        F.transform("a", lambda x: x["to_city"]).alias("travel_array"),
    )


def travel_flows(changes: DataFrame) -> DataFrame:
    """Moves between each pair of cities: ``from_city, to_city, moves, travellers``."""
    return changes.groupBy("from_city", "to_city").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("user_id").alias("travellers")
    )


def kept_daily_rows(msgs: DataFrame, order: Sequence[str] = ("message_id", "zone_id", "lat", "lon")) -> DataFrame:
    """Each ``(user, date, city)``'s first message: ``user_id, date, city, k``
    where ``k`` is the struct of its order keys after the date."""
    return msgs.groupBy("user_id", "date", "city").agg(F.min(F.struct(*order)).alias("k"))


def city_stays(msgs: DataFrame, order: Sequence[str] = ("message_id", "zone_id", "lat", "lon")) -> DataFrame:
    """Split each user's trail into stays in one city.

    Keep each ``(date, city)``'s first message; a stay starts at the first kept
    row and at each row whose city differs from the previous kept row's.  It
    lasts until the next stay's start date; the last one until the user's
    last message date.  Columns: ``user_id, stay_no, city, start_date, days,
    next_start``.

    The windows run over the kept rows, at most one per user, day and city,
    so a user's window is bounded by the length of the period, not by how
    many messages they send.
    """
    kept = kept_daily_rows(msgs, order)
    w = Window.partitionBy("user_id").orderBy("date", "k")
    marked = kept.select(
        "user_id",
        "date",
        "k",
        "city",
        F.lag("city").over(w).alias("_prev"),
        F.max("date").over(Window.partitionBy("user_id")).alias("_last_date"),
    )
    starts = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("city")))
    ws = Window.partitionBy("user_id").orderBy("date", "k")
    nxt = F.lead("date").over(ws)
    return starts.select(
        "user_id",
        F.row_number().over(ws).alias("stay_no"),
        "city",
        F.col("date").alias("start_date"),
        F.datediff(F.coalesce(nxt, F.col("_last_date")), F.col("date")).alias("days"),
        nxt.alias("next_start"),
    )


def home_city(stays: DataFrame, min_days: int = 1) -> DataFrame:
    """City of each user's latest stay of at least ``min_days`` days (the
    latest, not the longest): ``user_id, home_city``."""
    return (
        stays.where(F.col("days") >= F.lit(min_days))
        .groupBy("user_id")
        .agg(F.max(F.struct("stay_no", "city")).alias("s"))
        .select("user_id", F.col("s.city").alias("home_city"))
    )


def message_steps(msgs: DataFrame, order: Sequence[str], distinct: bool = False) -> DataFrame:
    """Each located message with the previous one of the same user.

    Adds ``prev_message_id, prev_date, prev_lat, prev_lon`` and ``distance_km``
    between the two positions (NULL on a user's first message).
    """
    cols = ["user_id", "message_id", "date", "lat", "lon", *[c for c in order if c not in ("user_id", "message_id", "date", "lat", "lon")]]
    trail = msgs.select(*cols)
    if distinct:
        trail = trail.distinct()
    steps = with_previous(
        trail, key=["user_id"], order=order, carry=["message_id", "date", "lat", "lon"], chunks=message_chunks()
    )
    return steps.withColumn(
        "distance_km", haversine_km("prev_lat", "prev_lon", "lat", "lon")
    )


def zone_dwell_time(msgs: DataFrame) -> DataFrame:
    """Hours each user spends in each zone per week: ``user_id, zone_id, week, hours``.

    The time from a located message to the user's next one, in order
    ``(datetime, message_id, zone_id)``, belongs to the earlier one's zone and
    is split where a week begins.  Messages without a valid time are left out,
    and repeated rows change nothing.  Trails are cut by the hour, so no task
    holds all messages of a busy user.
    """
    order = ["datetime", "message_id", "zone_id"]
    trail = materialize(msgs.where(F.col("datetime").isNotNull()).select("user_id", *order).distinct(), "timed_trail")
    steps = with_previous(trail, ["user_id"], order, ["datetime", "zone_id"], [F.to_date("datetime"), F.hour("datetime")])
    steps = steps.where(F.col("prev_datetime") < F.col("datetime"))
    weeks = F.sequence(week_start(F.to_date("prev_datetime")), week_start(F.to_date("datetime")), F.expr("interval 7 days"))
    spans = steps.select("user_id", F.col("prev_zone_id").alias("zone_id"), "prev_datetime", "datetime", F.explode(weeks).alias("week"))
    monday = micros(F.col("week").cast("timestamp_ntz"))
    spent = F.least(micros("datetime"), monday + WEEK_MICROS) - F.greatest(micros("prev_datetime"), monday)
    total = spans.groupBy("user_id", "zone_id", "week").agg(F.sum(spent).alias("us")).where(F.col("us") > 0)
    return total.select("user_id", "zone_id", "week", (F.col("us") / 3_600_000_000).alias("hours"))


def user_travel_distance(steps: DataFrame) -> DataFrame:
    """``user_id, total_km, max_leg_km`` summed over consecutive messages."""
    return steps.groupBy("user_id").agg(
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"),
        F.max("distance_km").alias("max_leg_km"),
    )


def latest_features(messages: DataFrame) -> DataFrame:
    """One aggregation over every message with a sender, located or not.

    Returns ``user_id, act_city, time, tz, city_at_time``: the city of the
    last located message, and the latest parsed instant among located
    messages with that message's zone timezone and city.  Every sender gets
    a row; features are NULL when no message qualifies.  ``messages`` must
    carry ``lat, lon, zone_id, city, tz``.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    order = F.struct(*MESSAGE_ORDER)
    last = F.max_by(F.col("city"), F.when(located, order)).alias("_act")
    timed_order = F.when(located & F.col("datetime").isNotNull(), F.struct("datetime", *MESSAGE_ORDER))
    timed = F.max_by(F.struct("datetime", "city", "tz"), timed_order).alias("_timed")
    return messages.groupBy("user_id").agg(last, timed).select(
        "user_id",
        F.col("_act").alias("act_city"),
        F.col("_timed.datetime").alias("time"),
        F.col("_timed.tz").alias("tz"),
        F.col("_timed.city").alias("city_at_time"),
    )

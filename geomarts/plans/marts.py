"""The three marts: users' geo profiles, zone activity and friend picks.

Each builder takes the raw events and validated zones and returns a
DataFrame; ``write_mart`` and the ``refresh_*`` jobs put them in storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import local_time
from geomarts.operators import activity, radius, social, trails
from geomarts.operators.zones import tag_nearest_zone
from geomarts.plans.workspace import materialize, utc_now_literal
from geomarts.sources.events import message_events
from geomarts.sources.zones import Zone, ZoneSet

USERS_COLUMNS = ["user_id", "act_city", "home_city", "travel_count", "travel_array", "time", "timezone", "local_time"]
ZONES_COLUMNS = [
    "month", "week", "zone_id",
    "week_message", "week_reaction", "week_subscription", "week_user",
    "month_message", "month_reaction", "month_subscription", "month_user",
]
FRIENDS_COLUMNS = ["user_left", "user_right", "processed_dttm", "zone_id"]


def messages_with_zones(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Messages that have a sender, located or not, with their zone's fields."""
    return tag_nearest_zone(message_events(events), zones, columns=("zone_id", "city", "tz"))


def users_mart(
    events: DataFrame,
    zones: ZoneSet | Sequence[Zone],
    min_days: int = 1,
    timezone_prefix: str = trails.TIMEZONE_PREFIX,
) -> DataFrame:
    """Per-user geo profile: one row per message sender.

    ``act_city`` (city of the last located message), ``home_city`` (latest
    stay of ``min_days`` or more), ``travel_count``/``travel_array`` (city
    changes along all located messages), ``time`` (latest activity instant),
    ``timezone`` (``Australia/<city>`` of that message) and ``local_time``
    (the instant on that zone's clock).  Every feature is NULL when the user
    has no qualifying located message.

    The log is read and tagged once, into a narrow table that all features are
    derived from.
    """
    return profiles(materialize(messages_with_zones(events, zones), "tagged_messages"), min_days, timezone_prefix)


def profiles(all_msgs: DataFrame, min_days: int = 1, timezone_prefix: str = trails.TIMEZONE_PREFIX) -> DataFrame:
    """The users mart from stored ``messages_with_zones``."""
    latest = trails.latest_features(all_msgs).select(
        "user_id",
        "act_city",
        "time",
        F.concat(F.lit(timezone_prefix), F.col("city_at_time")).alias("timezone"),
        local_time("time", "tz").alias("local_time"),
    )
    msgs = all_msgs.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    home = trails.home_city(trails.city_stays(msgs), min_days=min_days)
    travel = trails.travel_history(trails.city_steps(msgs))
    out = latest.join(home, "user_id", "left").join(travel, "user_id", "left")
    return out.select(*USERS_COLUMNS)


def zones_mart(
    events: DataFrame,
    zones: ZoneSet | Sequence[Zone],
    anchor: str = "last",
    fill_gaps: bool = False,
) -> DataFrame:
    """Weekly and monthly activity per zone; see ``activity.zones_mart``."""
    return activity.zones_mart(activity.tagged_events(events, zones), anchor=anchor, fill_gaps=fill_gaps)


def positions(events: DataFrame, zones: ZoneSet | Sequence[Zone]) -> DataFrame:
    """Each sender's last position (none when their last message is
    unlocated) with the city of its nearest zone: ``user_id, lat, lon, city``."""
    last = trails.last_position(events, zones)
    return last.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("user_id", "lat", "lon", "city")


def friend_candidates(
    events: DataFrame,
    zones: ZoneSet | Sequence[Zone],
    radius_km: float = 1.0,
    undirected: bool = False,
) -> DataFrame:
    """Qualifying pairs before stamping: ``user_left, user_right,
    distance_km, shared_channels, multiplicity, zone_id``.

    A pair qualifies when both users' last positions lie within
    ``radius_km``, they share a channel and neither ever messaged the other.
    The proximity join runs first, being the most selective; users bring their
    channels along, so pairs that share none are never shuffled.  Every test is
    symmetric, so the joins run on unordered pairs (``user_left <
    user_right``) and the survivors are mirrored at the end unless
    ``undirected``; ``zone_id`` is then the city of each row's left user.
    """
    pos = positions(events, zones)
    subscribers = pos.join(social.channels_by_subscriber(social.subscription_edges(events)), "user_id")
    near = radius.pairs_within_radius(subscribers, radius_km=radius_km, carry=["channels"])
    shared = social.shared_channels(near.where(F.col("user_left") < F.col("user_right")))
    rows = social.contact_rows(events)
    contacts = rows.select(
        F.least("sender", "recipient").alias("user_left"), F.greatest("sender", "recipient").alias("user_right")
    ).distinct()
    kept = social.never_contacted(shared, contacts)
    if not undirected:
        kept = social.mirror_pairs(kept, "distance_km", "shared_channels", "multiplicity")
    city = pos.select(F.col("user_id").alias("user_left"), F.col("city").alias("zone_id"))
    return kept.join(city, "user_left", "left")


def friends_mart(
    events: DataFrame,
    zones: ZoneSet | Sequence[Zone],
    radius_km: float = 1.0,
    pairs: str = "directed",
    as_of: str | None = None,
) -> DataFrame:
    """Friend recommendations: nearby co-subscribers who never messaged.

    ``pairs`` is ``"directed"`` (each ordered pair once, both directions),
    ``"undirected"`` (``user_left < user_right``) or ``"bag"`` (each ordered
    pair repeated once per matching pair of subscription rows).
    ``processed_dttm`` is ``as_of`` (text) or the UTC time of the call, the
    same on every row.  ``zone_id`` is the city nearest ``user_left``.
    """
    if pairs not in ("directed", "undirected", "bag"):
        raise ValueError(f"unknown pairs mode: {pairs}")
    cand = friend_candidates(events, zones, radius_km=radius_km, undirected=(pairs == "undirected"))
    if pairs == "bag":
        cand = cand.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("multiplicity").cast("int"))))
    stamp = F.lit(as_of or utc_now_literal()).cast("timestamp_ntz")
    return cand.select("user_left", "user_right", stamp.alias("processed_dttm"), "zone_id")


def shared_channel_counts(events: DataFrame, zones: ZoneSet | Sequence[Zone], radius_km: float = 1.0) -> DataFrame:
    """Why each pair is recommended: ``user_left, user_right,
    shared_channels, distance_km``."""
    cand = friend_candidates(events, zones, radius_km=radius_km)
    return cand.select("user_left", "user_right", "shared_channels", "distance_km")


def recommendations_per_zone(friends: DataFrame) -> DataFrame:
    """``zone_id, pairs, users``: recommendations per city of ``user_left``."""
    return friends.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("user_left").alias("users")
    )



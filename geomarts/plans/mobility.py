"""Jobs about where users are, live and travel.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import engagement, trails
from geomarts.sources import tables
from geomarts.sources.events import message_events


def _msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trails.located_messages(tables.events(spark, data_dir), tables.zones(spark, data_dir))


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which city each user is in now: the city of their last located message."""
    return trails.current_city(_msgs(spark, data_dir))


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's last message position and zone, with no fallback to
    earlier positions when the last message is unlocated."""
    return trails.last_position(tables.events(spark, data_dir), tables.zones(spark, data_dir)).select(
        "user_id", "message_id", "date", "lat", "lon", "zone_id", "city"
    )


def last_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest activity instant per user and the ``Australia/<city>`` label."""
    return trails.last_activity_time(_msgs(spark, data_dir))


def last_activity_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest activity instant per user on its zone's local clock."""
    return trails.last_activity_local_time(_msgs(spark, data_dir))


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities each user posted from on each day, with the first message id."""
    return trails.daily_visits(_msgs(spark, data_dir)).select("user_id", "date", "city", "message_id")


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of city along each user's message trail."""
    return trails.city_changes(_msgs(spark, data_dir)).select(
        "user_id", "seq", "date", "message_id", "from_city", "to_city"
    )


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities each user travelled to, in order, and the number of moves."""
    return trails.travel_history(trails.city_steps(_msgs(spark, data_dir)))


def travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between each pair of cities over all users."""
    return trails.travel_flows(trails.city_steps(_msgs(spark, data_dir)))


def distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user who has sent a message, located or not."""
    return message_events(tables.events(spark, data_dir, event_type="message")).select("user_id").distinct()


def _located_sender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = tables.events(spark, data_dir, event_type="message")
    e = F.col("event")
    return ev.where(e["message_from"].isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def consecutive_message_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each message and the same user's previous message.

    Repeated rows count once; ties in ``(date, message_id, lat, lon)`` are
    ordered by the rest of the row.
    """
    rows = _located_sender_rows(spark, data_dir).distinct()
    e = F.col("event")
    msgs = rows.select(
        e["message_from"].alias("user_id"), e["message_id"].alias("message_id"), "date", "lat", "lon", "event"
    )
    steps = trails.message_steps(msgs, order=("date", "message_id", "lat", "lon", "event"))
    return steps.where(F.col("prev_date").isNotNull() | F.col("prev_lat").isNotNull()).select(
        "user_id", "message_id", "date", "prev_message_id", "prev_date", "distance_km"
    )


def user_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and longest distance between each user's consecutive located messages."""
    e = F.col("event")
    msgs = _located_sender_rows(spark, data_dir).select(
        e["message_from"].alias("user_id"), e["message_id"].alias("message_id"), "date", "lat", "lon"
    )
    steps = trails.message_steps(msgs, order=("date", "message_id", "lat", "lon"))
    return trails.user_travel_distance(steps)


def dormant_users(spark: SparkSession, data_dir: str, idle_days: int = 30) -> DataFrame:
    """Senders whose latest message is more than ``idle_days`` before the
    latest date in the whole log."""
    events = tables.events(spark, data_dir)
    max_date = events.agg(F.max("date").alias("d")).first()["d"]
    last = message_events(events).groupBy("user_id").agg(F.max("date").alias("last_date"))
    silent = F.datediff(F.lit(max_date), F.col("last_date"))
    return last.select("user_id", "last_date", silent.alias("days_silent")).where(
        F.col("days_silent") > F.lit(idle_days)
    )


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's trail split into stays in one city, with their length in days."""
    return trails.city_stays(_msgs(spark, data_dir)).select("user_id", "stay_no", "city", "start_date", "days")


def home_city(spark: SparkSession, data_dir: str, min_days: int = 1) -> DataFrame:
    """Each user's home city: the latest city they stayed in for ``min_days`` or more."""
    return trails.home_city(trails.city_stays(_msgs(spark, data_dir)), min_days=min_days)


def settled_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home city requiring a stay of at least 27 days."""
    return home_city(spark, data_dir, min_days=27)


def users_away_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose current city differs from their home city."""
    msgs = _msgs(spark, data_dir)
    home = trails.home_city(trails.city_stays(msgs))
    act = trails.current_city(msgs)
    return home.join(act, "user_id").where(F.col("home_city") != F.col("act_city")).select(
        "user_id", "home_city", "act_city"
    )


def city_stay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay lengths per city over all users: count, mean and longest."""
    stays = trails.city_stays(_msgs(spark, data_dir))
    return stays.groupBy("city").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def zone_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose home city is each city."""
    home = trails.home_city(trails.city_stays(_msgs(spark, data_dir)))
    return home.groupBy(F.col("home_city").alias("city")).agg(F.count(F.lit(1)).alias("residents"))


def zone_current_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose current city is each city."""
    act = trails.current_city(_msgs(spark, data_dir))
    return act.groupBy(F.col("act_city").alias("city")).agg(F.count(F.lit(1)).alias("users"))


def zone_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each user spends in each zone per week, from consecutive located messages."""
    return trails.zone_dwell_time(_msgs(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who started in each month still write in later months."""
    return engagement.monthly_retention(message_events(tables.events(spark, data_dir)))

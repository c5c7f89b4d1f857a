"""Jobs about activity per zone and period.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import activity, trails
from geomarts.sources import tables


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.tagged_events(tables.events(spark, data_dir), tables.zones(spark, data_dir))


def zone_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, reactions and subscriptions per zone and week."""
    return activity.zone_period_activity(_tagged(spark, data_dir), "week")


def zone_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, reactions and subscriptions per zone and month."""
    return activity.zone_period_activity(_tagged(spark, data_dir), "month")


def user_anchor_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender placed in one zone and week by their latest located event."""
    return activity.anchor_events(_tagged(spark, data_dir), anchor="last")


def user_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender placed by their earliest located event, a registration proxy."""
    return activity.anchor_events(_tagged(spark, data_dir), anchor="first")


def zone_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored users per zone by week and by month."""
    anchors = activity.anchor_events(_tagged(spark, data_dir), order=("date", "message_id", "zone_id"))
    return activity.zone_user_counts(anchors)


def zone_activity_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones mart with real user totals on every row, never NULL."""
    return activity.zones_mart(_tagged(spark, data_dir), fill_gaps=True)


def zones_mart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones mart as a DataFrame, without writing it."""
    return activity.zones_mart(_tagged(spark, data_dir))


def zone_monthly_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and messages per zone and month."""
    msgs = trails.located_messages(tables.events(spark, data_dir), tables.zones(spark, data_dir))
    return activity.zone_monthly_senders(msgs)


def zone_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's weekly located message count against the week before."""
    return activity.zone_week_over_week(_tagged(spark, data_dir))


def channel_zone_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions and distinct subscribers of each channel per zone."""
    from geomarts.operators.zones import tag_nearest_zone

    ev = tables.events(spark, data_dir, event_type="subscription")
    e = F.col("event")
    subs = ev.where(
        e["subscription_channel"].isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(e["subscription_channel"].alias("channel"), e["user"].alias("subscriber"), "lat", "lon")
    tagged = tag_nearest_zone(subs, tables.zones(spark, data_dir), columns=("zone_id",))
    return tagged.groupBy("channel", "zone_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.countDistinct("subscriber").alias("subscribers")
    )

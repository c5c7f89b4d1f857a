"""Approximate jobs.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.time import week_start
from geomarts.operators import activity, estimates, trails
from geomarts.sources import tables


def approx_zone_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders and exact messages per zone and week."""
    msgs = trails.located_messages(tables.events(spark, data_dir, event_type="message"), tables.zones(spark, data_dir))
    msgs = msgs.withColumn("week", week_start("date"))
    return estimates.approx_distinct_per_group(msgs, ["week", "zone_id"], "user_id", "users", "messages")


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile stay length per city."""
    msgs = trails.located_messages(tables.events(spark, data_dir, event_type="message"), tables.zones(spark, data_dir))
    return estimates.approx_stay_quantiles(trails.city_stays(msgs))


def approx_channel_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers and exact subscription rows per channel."""
    e = F.col("event")
    subs = tables.events(spark, data_dir).where(e["user"].isNotNull() & e["subscription_channel"].isNotNull())
    subs = subs.select(e["subscription_channel"].alias("channel"), e["user"].alias("subscriber"))
    return estimates.approx_distinct_per_group(subs, ["channel"], "subscriber", "subscribers", "rows")


def sampled_zone_activity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-zone event counts estimated from a 5% row sample."""
    tagged = activity.tagged_events(tables.events(spark, data_dir), tables.zones(spark, data_dir))
    return estimates.sampled_period_counts(tagged, fraction=0.05)

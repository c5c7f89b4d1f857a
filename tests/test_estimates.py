"""Approximate jobs stay within their stated error bounds at sf0.01."""

import math

from pyspark.sql import functions as F

from geomarts.operators import activity, trails
from geomarts.plans import estimates, mobility
from geomarts.sources import tables


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = estimates.approx_channel_subscribers(spark, sf001)
    e = F.col("event")
    exact = (
        tables.events(spark, sf001)
        .where(e["user"].isNotNull() & e["subscription_channel"].isNotNull())
        .groupBy(e["subscription_channel"].alias("channel"))
        .agg(F.countDistinct(e["user"]).alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = got.join(exact, "channel").collect()
    assert all(r.rows == r.n for r in rows)
    good = sum(abs(r.subscribers - r.exact) <= 0.05 * r.exact for r in rows)
    assert good >= 0.95 * len(rows)


def test_zone_week_users_within_five_percent(spark, sf001):
    got = estimates.approx_zone_weekly_users(spark, sf001)
    msgs = trails.located_messages(tables.events(spark, sf001), tables.zones(spark, sf001))
    exact = msgs.groupBy(F.trunc("date", "week").alias("week"), "zone_id").agg(F.countDistinct("user_id").alias("exact"))
    rows = got.join(exact, ["week", "zone_id"]).collect()
    good = sum(abs(r.users - r.exact) <= 0.05 * r.exact for r in rows)
    assert good >= 0.95 * len(rows)


def test_stay_quantiles_rank_error(spark, sf001):
    got = {r.city: r for r in estimates.approx_stay_quantiles(spark, sf001).collect()}
    stays = mobility.city_stays(spark, sf001).collect()
    by_city = {}
    for s in stays:
        by_city.setdefault(s.city, []).append(s.days)
    for city, days in by_city.items():
        days.sort()
        n = len(days)
        assert got[city].stays == n
        for q, value in ((0.5, got[city].p50_days), (0.9, got[city].p90_days)):
            lo = sum(d < value for d in days)
            hi = sum(d <= value for d in days)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_counts_within_bound(spark, sf001):
    tagged = activity.tagged_events(tables.events(spark, sf001), tables.zones(spark, sf001))
    exact = {(r.month, r.zone_id): r for r in tagged.groupBy("month", "zone_id").agg(
        *[F.count_if(F.col("event_type") == t).alias(t) for t in ("message", "reaction", "subscription")]).collect()}
    est = estimates.sampled_zone_activity_estimate(spark, sf001).collect()
    for r in est:
        true = exact[(r.month, r.zone_id)]
        for t in ("message", "reaction", "subscription"):
            n = true[t]
            assert abs(r[f"est_{t}s"] - n) <= 4 * math.sqrt(19 * n) + 20


def test_staged_sample_size_within_bound(spark, sf001):
    from geomarts.plans import ingest

    staged = ingest.stage_events_sample(spark, sf001)
    full = tables.events(spark, sf001)
    counts = {r.event_type: r["count"] for r in full.groupBy("event_type").count().collect()}
    kept = {r.event_type: r["count"] for r in staged.groupBy("event_type").count().collect()}
    n, k = sum(counts.values()), sum(kept.values())
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    for t, c in counts.items():
        assert abs(kept.get(t, 0) - 0.05 * c) <= 4 * math.sqrt(c * 0.05 * 0.95)

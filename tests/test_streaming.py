"""Streaming jobs: results equal the batch jobs, and restarts change nothing."""

import os
import shutil

from pyspark.sql import functions as F

from geomarts.plans import activity, mobility
from geomarts.sources import tables
from geomarts.sources import keyed, versioned
from geomarts.streaming import jobs


def _split_log(spark, sf001, folder):
    """The event log written as three files, delivered one per micro-batch."""
    ev = tables.events(spark, sf001)
    for i, part in enumerate(ev.randomSplit([1.0, 1.0, 1.0], seed=5)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def test_weekly_activity_stream_and_restart(spark, scratch, sf001):
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    staged = _split_log(spark, sf001, os.path.join(scratch, "staged"))
    out, chk = os.path.join(scratch, "weekly_out"), os.path.join(scratch, "weekly_chk")
    zones = tables.zones(spark, sf001)
    src = os.path.join(staged, "part0")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(land, "a.parquet"))
    jobs.run_zone_weekly_activity(jobs.event_stream(spark, land), zones, out, chk).awaitTermination()
    for i in (1, 2):
        src = os.path.join(staged, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(land, f"{i}.parquet"))
    jobs.run_zone_weekly_activity(jobs.event_stream(spark, land), zones, out, chk).awaitTermination()
    result = sorted(versioned.read_latest(spark, out).select("week", "zone_id", "messages", "reactions", "subscriptions").collect())
    assert result == sorted(activity.zone_weekly_activity(spark, sf001).collect())
    versions = versioned.committed_versions(spark, out)
    jobs.run_zone_weekly_activity(jobs.event_stream(spark, land), zones, out, chk).awaitTermination()
    assert versioned.committed_versions(spark, out) == versions


def test_current_city_stream_matches_batch(spark, sf001):
    got = sorted(jobs.stream_current_city(spark, sf001).collect())
    assert got == sorted(mobility.current_city(spark, sf001).collect())


def test_contact_pairs_stream_emits_each_pair_once(spark, scratch, sf001):
    out, chk = os.path.join(scratch, "pairs_out"), os.path.join(scratch, "pairs_chk")
    for _ in range(2):
        jobs.run_contact_pairs(jobs.event_stream(spark, sf001, "geo_events.parquet"), out, chk).awaitTermination()
    pairs = spark.read.parquet(out)
    assert pairs.count() == pairs.distinct().count()
    assert pairs.where(F.col("user_left").isNull()).count() == 0


def test_streams_read_a_table_that_is_a_folder(spark, scratch, sf001):
    folder = os.path.join(scratch, "folder_tables")
    for name in ("geo_events", "geo_events_late", "geo_cities"):
        spark.read.parquet(tables.table_path(sf001, name)).repartition(3).write.parquet(tables.table_path(folder, name))
    for job in (jobs.stream_dedup_events, jobs.stream_hourly_zone_messages):
        one, many = job(spark, sf001), job(spark, folder)
        assert one.count() > 0
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_keyed_tables_write_only_changes_and_survive_restarts(spark, scratch):
    root = os.path.join(scratch, "keyed")
    want = {}

    def batch(n, rows):
        keyed.write_changes(spark.createDataFrame(rows, "k long, v string"), n, root, ["k"], merge_after=3)

    assert keyed.read_keyed(spark, root, ["k"]) is None
    for n in range(8):
        rows = [(k, f"{n}") for k in range(n, 100 if n == 0 else n + 3)]
        batch(n, rows)
        want |= dict(rows)
        if n in (1, 5):  # written again after a stop
            batch(n, rows)
        assert dict(map(tuple, keyed.read_keyed(spark, root, ["k"]).collect())) == want
    sizes = {n: spark.read.parquet(p).count() for n, p in versioned.newest_attempts(spark, os.path.join(root, "changes")).items()}
    assert sizes == {0: 100, **{n: 3 for n in range(1, 8)}}
    assert versioned.committed_versions(spark, os.path.join(root, "merged")) == [2, 5]

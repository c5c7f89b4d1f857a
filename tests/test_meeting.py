"""Gathering places, encounters, stays in zones and engagement against plain loops over made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import TWO_ZONES, event, events_df
from geomarts.functions.time import micros
from geomarts.operators import gatherings, trails
from geomarts.operators.encounters import user_encounters
from geomarts.operators.engagement import monthly_retention, user_engagement
from geomarts.operators.social import channel_recommendations
from geomarts.operators.tiles import tiled

DEGREE = 180 / math.pi / 6371  # a km of latitude


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _places(rows, radius, least):
    points = sorted({r[1:] for r in rows})
    near = {p: [q for q in points if abs(p[0] - q[0]) < 2 * radius * DEGREE and _km(p, q) <= radius] for p in points}
    users = defaultdict(set)
    for user, *p in rows:
        users[tuple(p)].add(user)
    busy = {p for p in points if len(set().union(*(users[q] for q in near[p]))) >= least}
    out = set()
    while busy:
        todo = [busy.pop()]
        place = set(todo)
        while todo:
            new = busy.intersection(near[todo.pop()])
            busy -= new
            place |= new
            todo += new
        out.add((*min(place), len(set().union(*(users[p] for p in place))), sum(tuple(r[1:]) in place for r in rows)))
    return out


def test_places_match_comparing_all_points(spark):
    rnd = random.Random(4)
    rows = [(0, rnd.gauss(50, 1e-4), rnd.gauss(8, 1e-4)) for _ in range(900)]  # one account alone
    rows += [(u, 50 + 2.2e-3, 8.0) for u in range(1, 4)]  # too few beside it
    rows += [(u % 9 + 10, 10 + u * 0.09 * DEGREE, 20.0) for u in range(120)]  # a chain of single points
    rows += [(u, rnd.gauss(-30, 2e-4), rnd.gauss(100, 2e-4)) for u in range(300)]  # a crowd
    rows += [(u, rnd.gauss(-30, 2e-4), rnd.gauss(100 + 1.9e-3, 2e-4)) for u in range(200)]  # another, just apart or not
    rows += [(u, 0.0, s * (180 - 1e-4)) for u in range(3) for s in (1, -1)] + [(u, 0.0, 180.0) for u in (7, 8)]  # across the 180th meridian
    rows += [(u, 90 - 1e-4, 60.0 * u) for u in range(6)]  # round the pole
    rows += rnd.choices(rows, k=50)
    for radius, least in ((0.1, 5), (0.03, 4)):
        df = spark.createDataFrame([*rows, (None, 1.0, 1.0), (1, None, 1.0)], "user_id long, lat double, lon double")
        assert {tuple(r) for r in gatherings.gathering_places(df, radius, least).collect()} == _places(rows, radius, least)
        assert {tuple(r) for r in gatherings.gathering_places(df, radius, least, crowd=60).collect()} == _places(rows, radius, least)
    assert gatherings.gathering_places(df.limit(0)).count() == 0


def test_encounters_match_comparing_all_points(spark):
    rnd = random.Random(6)
    start = dt.datetime(2022, 3, 1, 23, 30)
    spots = [(-33.9, 151.2), (0.0, 179.998), (0.0, -179.998), (89.999, 10.0), (89.999, -170.0)]
    rows = []
    for _ in range(500):
        lat, lon = rnd.choice(spots)
        time = start + dt.timedelta(seconds=rnd.randrange(0, 40 * 3600, 600))
        rows.append((rnd.randrange(12), min(90.0, lat + rnd.uniform(0, 0.012)), lon, time))
    rows += [(20, 5.0, 5.0, start), (21, 5.0, 5.0, start + dt.timedelta(hours=1)), (22, 5.0, 5.0, start + dt.timedelta(hours=1, microseconds=1))]
    want = defaultdict(list)
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs(a[3] - b[3]) <= dt.timedelta(hours=1) and _km(a[1:], b[1:]) <= 1:
                want[a[0], b[0]].append(max(a[3], b[3]))
    df = spark.createDataFrame([*rows, *rows[:20], (1, 5.0, 5.0, None)], "user_id long, lat double, lon double, datetime timestamp_ntz")
    got = {(r.user_left, r.user_right): (r.days, r.first_met, r.last_met) for r in user_encounters(df).collect()}
    assert got == {k: (len({t.date() for t in v}), min(v), max(v)) for k, v in want.items()} and (20, 21) in got and (20, 22) not in got


def test_hours_in_zones_are_split_at_weeks_and_add_up(spark):
    rows = [
        event(sender=1, message_id=5, lat=0.0, lon=0.1, datetime="2022-01-02 22:00:00"),  # a Sunday
        event(sender=1, message_id=6, lat=0.0, lon=0.9, datetime="2022-01-03T01:30:00.5"),
        event(sender=1, message_id=6, lat=0.0, lon=0.9, datetime="2022-01-03T01:30:00.5"),
        event(sender=1, message_id=7, lat=0.0, lon=0.1, datetime="2022-01-17 00:00:00"),
        event(sender=1, message_id=8, lat=0.0, lon=0.1, datetime="2022-02-30 00:00:00"),
        event(sender=2, message_id=9, lat=0.0, lon=0.1, datetime="2022-01-17 00:00:00"),
    ]
    got = trails.zone_dwell_time(trails.located_messages(events_df(spark, rows), TWO_ZONES)).collect()
    found = {(r.user_id, r.zone_id, str(r.week)): r.hours for r in got}
    half = 0.5 / 3600
    assert found == pytest.approx({(1, 1, "2021-12-27"): 2, (1, 1, "2022-01-03"): 1.5 + half, (1, 2, "2022-01-03"): 166.5 - half, (1, 2, "2022-01-10"): 168})
    assert sum(found.values()) == pytest.approx(14 * 24 + 2)


def test_repeated_messages_do_not_multiply_reactions(spark):
    rows = [event(sender=1, message_id=5)] * 3 + [event(sender=2, message_id=5), event(sender=2), event(message_id=5)]
    rows += [event("reaction", message_id=5, reaction_from=u, reaction_type=k) for u, k in ((1, "LIKE"), (3, "like"), (3, "dislike"), (None, None))]
    rows += [event("reaction", reaction_from=4, reaction_type="like"), event("reaction", message_id=99, reaction_from=4)]
    got = sorted(tuple(r) for r in user_engagement(events_df(spark, rows)).collect())
    assert got == [(1, 3, 4, 2, 1, 2, 1), (2, 2, 4, 2, 1, 2, 0), (3, 0, 0, 0, 0, 0, 2), (4, 0, 0, 0, 0, 0, 2)]
    assert user_engagement(events_df(spark, [])).count() == 0


def test_retention_has_months_in_which_nobody_wrote(spark):
    rows = [event(sender=1, date="2022-01-31"), event(sender=2, date="2022-01-01"), event(sender=2, date="2022-04-01"), event(sender=3, date="2022-03-05")]
    msgs = events_df(spark, rows * 2).select(F.col("event.message_from").alias("user_id"), "date")
    got = [(str(r.cohort)[:7], str(r.month)[:7], r.users, r.active, r.share) for r in monthly_retention(msgs).orderBy("cohort", "month").collect()]
    assert got == [
        ("2022-01", "2022-01", 2, 2, 1.0), ("2022-01", "2022-02", 2, 0, 0.0), ("2022-01", "2022-03", 2, 0, 0.0), ("2022-01", "2022-04", 2, 1, 0.5),
        ("2022-03", "2022-03", 1, 1, 1.0), ("2022-03", "2022-04", 1, 0, 0.0),
    ]
    assert monthly_retention(msgs.limit(0)).count() == 0


def test_channels_of_contacts_are_ranked_without_gaps(spark):
    rows = [event(sender=1, to=u) for u in range(2, 40)] + [event(sender=2, to=1), event(sender=1, to=1)]
    rows += [event("subscription", user=u, channel=c << 19) for u in range(2, 40) for c in range(1, 30) if u % c == 0]
    rows += [event("subscription", user=1, channel=3 << 19), event("subscription", user=50, channel=1)]
    got = {(r.user_id, r.channel >> 19): (r.contacts, r["rank"]) for r in channel_recommendations(events_df(spark, rows)).collect()}
    count = {c: sum(u % c == 0 for u in range(2, 40)) for c in range(1, 30) if c != 3}
    order = sorted(count, key=lambda c: (-count[c], c))
    want = {(1, c): (count[c], i) for i, c in enumerate(order, 1)} | {(u, 3): (1, 1) for u in range(2, 40) if u % 3}
    assert got == want


def test_channels_of_busy_users_are_the_same(spark):
    rnd = random.Random(8)
    rows = [event(sender=rnd.randrange(20), to=rnd.randrange(60)) for _ in range(150)]
    rows += [event("subscription", user=rnd.randrange(60), channel=rnd.randrange(9)) for _ in range(150)]
    all_at_once, some_spread = (channel_recommendations(events_df(spark, rows), busy=n).collect() for n in (1000, 5))
    assert sorted(all_at_once) == sorted(some_spread) and len(all_at_once) > 100


def _crowd(spark, n):
    rnd = random.Random(9)
    start = dt.datetime(2022, 3, 1)
    rows = [(rnd.randrange(9), 50 + rnd.random() / 4, 8 + rnd.random() / 4, start + dt.timedelta(minutes=rnd.randrange(6000))) for _ in range(n)]
    return spark.createDataFrame(rows, "user_id long, lat double, lon double, datetime timestamp_ntz")


def test_encounters_in_crowded_tiles_are_the_same(spark):
    whole, spread = (sorted(user_encounters(_crowd(spark, 2000), minutes=120, crowd=n).collect()) for n in (10_000, 50))
    assert whole == spread and len(whole) > 10


def test_points_are_copied_to_few_tiles(spark):
    points = _crowd(spark, 2000).withColumn("us", micros("datetime"))
    assert 2000 <= tiled(points, 1.0, F.col("us"), 3_600_000_000).count() < 4000

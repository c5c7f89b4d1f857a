import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import event, events_df
from geomarts.operators import social
from geomarts.operators.radius import pairs_within_radius
from geomarts.plans.marts import friends_mart, shared_channel_counts
from geomarts.sources.zones import Zone

ZONES = [Zone(1, "Null Island", 0.0, 0.0, None)]
AS_OF = "2024-03-01 12:00:00"


def _friends_events(spark):
    """Users 1-4 last seen at longitude 0 and latitudes 0, 0.008, -0.009 and
    0.001; user 5's last message is unlocated.  All five share channel 10;
    users 1 and 2 also share channel 11, each with two subscription rows
    there.  User 4 once messaged user 1.  Made-up rows."""
    rows = []
    for u, lat in ((1, 0.0), (2, 0.008), (3, -0.009), (4, 0.001)):
        rows.append(event(date="2024-01-02", lat=lat, lon=0.0, message_id=u, sender=u))
    rows.append(event(date="2024-01-01", lat=0.0, lon=0.0, message_id=50, sender=5))
    rows.append(event(date="2024-01-03", message_id=51, sender=5))
    rows.append(event(date="2024-01-01", message_id=60, sender=4, to=1))
    for u in (1, 2, 3, 4, 5):
        rows.append(event("subscription", user=u, channel=10))
    for u in (1, 2):
        rows += [event("subscription", user=u, channel=11)] * 2
    return events_df(spark, rows)


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("directed", [(1, 2), (2, 1), (2, 4), (4, 2)]),
        ("undirected", [(1, 2), (2, 4)]),
        ("bag", [(1, 2)] * 5 + [(2, 1)] * 5 + [(2, 4), (4, 2)]),
    ],
)
def test_friends_worked_case(spark, mode, expected):
    out = friends_mart(_friends_events(spark), ZONES, pairs=mode, as_of=AS_OF).collect()
    assert sorted((r.user_left, r.user_right) for r in out) == sorted(expected)
    assert {r.zone_id for r in out} == {"Null Island"}
    assert {str(r.processed_dttm) for r in out} == {AS_OF}


def test_shared_channel_counts(spark):
    out = {(r.user_left, r.user_right): r for r in shared_channel_counts(_friends_events(spark), ZONES).collect()}
    assert out[(1, 2)].shared_channels == 2 and out[(2, 4)].shared_channels == 1
    assert out[(1, 2)].distance_km == pytest.approx(0.889559, abs=1e-6)


def _brute(points, radius):
    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dl = math.radians(b[1] - a[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))

    return {(i, j) for i, a in points.items() for j, b in points.items() if i != j and hav(a, b) <= radius}


def test_radius_join_equals_brute_force(spark):
    rnd = random.Random(3)
    points = {}
    # Clusters at ordinary places, at both poles and across the antimeridian.
    centres = [(-33.9, 151.2), (89.999, 0.0), (-89.9995, 45.0), (0.0, 179.9995), (10.0, -179.9999)]
    for i in range(400):
        c = centres[i % len(centres)]
        points[i] = (max(-90.0, min(90.0, c[0] + rnd.uniform(-0.01, 0.01))), ((c[1] + rnd.uniform(-0.01, 0.01) + 180) % 360) - 180)
    df = spark.createDataFrame([(k, *v) for k, v in points.items()], "user_id long, lat double, lon double")
    got = {(r.user_left, r.user_right) for r in pairs_within_radius(df, 1.0).collect()}
    assert got == _brute(points, 1.0)
    assert all((b, a) in got for a, b in got)


def test_radius_join_plan_has_no_cross_join(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.001)], "user_id long, lat double, lon double")
    plan = pairs_within_radius(df, 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert pairs_within_radius(df, 1.0).where(F.col("user_left") == 1).count() == 1


def test_grid_join_equals_plain_join_on_a_hot_key(spark):
    from geomarts.operators.skew import grid_join

    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(3)]
    left = spark.createDataFrame(rows, "k string, a long")
    right = spark.createDataFrame(rows, "k string, b long")
    salted = grid_join(left, right, ["k"], ["a"], ["b"], pairs_per_cell=1000)
    plain = left.join(right, ["k"])
    assert sorted(salted.select("k", "a", "b").collect()) == sorted(plain.select("k", "a", "b").collect())


def test_shared_channels_are_counted_where_pairs_meet(spark):
    rows = [(1, 2, {7: 2, 8: 1, 9: 4}, {9: 3, 7: 1}), (1, 3, {7: 2}, {8: 1})]
    pairs = spark.createDataFrame(rows, "user_left long, user_right long, channels_left map<long,long>, channels_right map<long,long>")
    shared = social.shared_channels(pairs)
    assert [tuple(r) for r in shared.collect()] == [(1, 2, 2, 14)]
    assert "Exchange" not in shared._jdf.queryExecution().executedPlan().toString()

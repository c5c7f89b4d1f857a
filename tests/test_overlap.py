"""Counts of common items against plain Python, on made-up ids."""

import random

import pytest
from conftest import event, events_df
from geomarts.operators.social import co_subscribers, contact_recommendations, never_contacted_co_subscribers


@pytest.fixture(scope="module")
def made_up(spark):
    rnd = random.Random(4)
    sets = {10 * i: {rnd.randrange(40) for _ in range(rnd.randrange(1, 6))} | ({99} if i % 7 else set()) for i in range(90)}
    apart = {(a, b) for a, b in (rnd.sample(sorted(sets), 2) for _ in range(300))}
    apart |= {(b, a) for a, b in apart} | {(5, 10), (10, 5), (10, 10)}
    frame = spark.createDataFrame([(i, x) for i, items in sets.items() for x in items], "id long, item long")
    common = {(a, b): n for a in sets for b in sets if a != b and (n := len(sets[a] & sets[b]))}
    return frame, spark.createDataFrame(sorted(apart), "user_left long, user_right long"), common, apart


def best(pairs, user):
    return sorted((-n, b) for (a, b), n in pairs.items() if a == user)[:3]


def test_pairs_are_not_shuffled(spark):
    edges = spark.createDataFrame([(i, 1, 1) for i in range(300)], "subscriber long, channel long, subscriptions long")
    pairs = co_subscribers(edges)
    assert pairs.count() == 300 * 299
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("FlatMapGroupsInArrow") < plan.index("Aggregate")


def test_contacts_are_left_out_without_a_join(spark):
    rows = [event("subscription", user=i, channel=7) for i in range(5)] + [event(sender=1, to=3), event(sender=4, to=0)]
    pairs = never_contacted_co_subscribers(events_df(spark, rows))
    apart = {(1, 3), (3, 1), (4, 0), (0, 4)}
    assert sorted(map(tuple, pairs.collect())) == sorted({(a, b) for a in range(5) for b in range(5) if a != b} - apart)
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_recommendations_join_no_pairs(spark):
    rows = [event(sender=100, to=i) for i in range(30)] + [event(sender=200, to=i) for i in (3, 4, 5)]
    best = contact_recommendations(events_df(spark, rows), top=2)
    assert "Join" not in best._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.user_left, r["rank"]): (r.user_right, r.mutual_contacts) for r in best.collect()}
    assert len(got) == 30 * 2 + 2
    assert (got[3, 1], got[3, 2], got[9, 1], got[9, 2]) == ((4, 2), (5, 2), (0, 1), (1, 1))
    assert (got[100, 1], got[200, 1]) == ((200, 3), (100, 3))

"""Users' trails on made-up messages between two zones A (0, 0) and B (0, 1)."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import TWO_ZONES, event, events_df
from geomarts.operators.sequence import with_position, with_previous
from geomarts.plans.marts import users_mart

A = (0.0, 0.0)
B = (0.0, 1.0)


def _trail(spark, user, steps):
    """steps: (city point or None, day of month); message ids rise in order."""
    rows = []
    for i, (point, day) in enumerate(steps):
        lat, lon = point if point else (None, None)
        rows.append(event(date=dt.date(2024, 1, day), lat=lat, lon=lon, message_id=100 + i, sender=user,
                          datetime=f"2024-01-{day:02d} 0{i % 10}:00:00"))
    return rows


CASES = [
    # messages, act_city, home_city, travel_array
    ([(A, 1)], "A", None, None),
    ([(A, 1), (A, 2)], "A", "A", None),
    ([(A, 1), (B, 5)], "B", "A", ["B"]),
    ([(A, 1), (B, 5), (B, 7)], "B", "B", ["B"]),
    ([(A, 1), (B, 1), (A, 1), (A, 4)], "A", "B", ["B", "A"]),
    ([(None, 1)], None, None, None),
]


@pytest.fixture(scope="module")
def mart(spark):
    rows = []
    for user, (steps, *_rest) in enumerate(CASES, start=1):
        rows += _trail(spark, user, steps)
    out = users_mart(events_df(spark, rows), TWO_ZONES).collect()
    return {r.user_id: r for r in out}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_trail_cases(mart, case):
    _, act, home, travel = CASES[case]
    row = mart[case + 1]
    assert row.act_city == act
    assert row.home_city == home
    assert row.travel_array == travel
    assert row.travel_count == (len(travel) if travel else None)


def test_timezone_label_and_local_time(mart):
    row = mart[3]
    assert row.timezone == "Australia/B"
    assert row.local_time is None
    row = mart[2]
    assert row.timezone == "Australia/A"
    assert row.local_time == row.time + dt.timedelta(hours=10, minutes=30)


def test_sender_without_location_keeps_row(mart):
    assert set(mart) == set(range(1, len(CASES) + 1))


def test_with_previous_equals_plain_lag(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        user = rnd.choice([1, 2, 3, 4, 5, 5, 5, 5])
        mid = rnd.choice([None] + list(range(0, 200)))
        rows.append((user, dt.date(2024, 1, rnd.randint(1, 5)), mid, rnd.random()))
    df = spark.createDataFrame(rows, "user_id int, date date, message_id int, v double").distinct()
    order = [F.col(c).asc_nulls_first() for c in ("date", "message_id", "v")]
    chunks = [F.col("date"), F.coalesce(F.shiftright("message_id", 4), F.lit(-(2**31)))]
    chunked = with_previous(df, ["user_id"], ["date", "message_id", "v"], ["v"], chunks)
    w = Window.partitionBy("user_id").orderBy(*order)
    plain = df.withColumn("prev_v", F.lag("v").over(w))
    cols = ["user_id", "date", "message_id", "v", "prev_v"]
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(chunked.select(cols).collect(), key=key) == sorted(plain.select(cols).collect(), key=key)


def test_top1_per_key(spark):
    from geomarts.operators.ranking import top1_per_key

    rows = [(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    assert sorted(top1_per_key(df, ["k"], ["o"]).collect()) == [(1, 5, "b"), (2, None, "d")]
    assert sorted(top1_per_key(df, ["k"], ["o"], last=False).collect()) == [(1, None, "a"), (2, None, "d")]


def test_positions_across_chunks(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.choice([None, *range(40)]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "user_id long, t long, i long")
    chunks = [F.coalesce(F.shiftright("t", 2), F.lit(-1))]
    got = with_position(df, key=["user_id"], order=["t", "i"], chunks=chunks, name="pos").collect()
    for user in range(3):
        mine = sorted((r for r in got if r.user_id == user), key=lambda r: (r.t is not None, r.t or 0, r.i))
        assert [r.pos for r in mine] == list(range(1, len(mine) + 1))

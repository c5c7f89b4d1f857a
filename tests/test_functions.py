import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts.functions import haversine_km, local_time, md5_prefix_u32, month_start, parse_event_datetime, week_start

# Great-circle distances on the 6371 km sphere.
DISTANCES = [
    ((0, 0), (0, 1), 111.194927),
    ((0, 0), (0.008, 0), 0.889559),
    ((0, 0), (0.009, 0), 1.000754),
    ((0, 179.999), (0, -179.999), 0.222390),
    ((0, 0), (0, 180), 20015.086796),
]


def test_haversine_worked_cases(spark):
    rows = [tuple(float(v) for v in (*a, *b)) for a, b, _ in DISTANCES] + [(None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r[0] for r in df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).collect()]
    for (_, _, want), value in zip(DISTANCES, got):
        assert value == pytest.approx(want, abs=1e-6)
    assert got[-1] is None


def test_haversine_never_nan_at_antipodes(spark):
    df = spark.createDataFrame([(10.0, 20.0, -10.0, -160.0)], "a double, b double, c double, d double")
    value = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    # Near antipodes the formula is ill-conditioned; it must stay finite and close.
    assert value == pytest.approx(20015.086796, abs=1e-3)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-01-02 03:04:05", dt.datetime(2022, 1, 2, 3, 4, 5)),
        ("2022-01-02T03:04:05", dt.datetime(2022, 1, 2, 3, 4, 5)),
        ("2022-01-02 03:04:05.123456", dt.datetime(2022, 1, 2, 3, 4, 5, 123456)),
        ("2022-01-02 03:04:05.5", dt.datetime(2022, 1, 2, 3, 4, 5, 500000)),
        ("2022-01-02 03:04:05.1234567", None),
        ("2022-02-30 00:00:00", None),
        ("2022-01-02 24:00:00", None),
        ("2022-01-02 23:59:60", None),
        (" 2022-01-02 03:04:05", None),
        ("", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_parse_event_datetime(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_datetime("t")).first()[0] == expected


def test_calendar_buckets(spark):
    df = spark.createDataFrame([(dt.date(2022, 2, 1),), (dt.date(2022, 1, 2),)], "d date")
    rows = df.select(week_start("d"), month_start("d")).collect()
    assert rows[0] == (dt.date(2022, 1, 31), dt.date(2022, 2, 1))
    assert rows[1] == (dt.date(2021, 12, 27), dt.date(2022, 1, 1))


@pytest.mark.parametrize(
    "utc,tz,local",
    [
        (dt.datetime(2024, 1, 20), "Australia/Adelaide", dt.datetime(2024, 1, 20, 10, 30)),
        (dt.datetime(2024, 7, 20), "Australia/Adelaide", dt.datetime(2024, 7, 20, 9, 30)),
        (dt.datetime(2024, 1, 20), "Australia/Brisbane", dt.datetime(2024, 1, 20, 10, 0)),
        (dt.datetime(2024, 1, 20), None, None),
    ],
)
def test_local_time(spark, utc, tz, local):
    df = spark.createDataFrame([(utc, tz)], "t timestamp_ntz, tz string")
    assert df.select(local_time("t", "tz")).first()[0] == local


def test_md5_prefix_matches_python(spark):
    import hashlib

    ids = [1, 42, 1000000000012, -7]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = [r[0] for r in df.select(md5_prefix_u32("k")).collect()]
    want = [int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) for i in ids]
    assert got == want
    assert df.select(md5_prefix_u32(F.lit(None).cast("bigint"))).first()[0] is None


def test_hours_do_not_depend_on_the_session_timezone(spark):
    from geomarts.functions.time import hour_start

    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([("2022-03-13 02:30:00",), ("2022-03-13 03:30:00",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # the clock goes from 2 to 3 that day
        hours = [str(r[0]) for r in times.select(hour_start(F.col("t").cast("timestamp_ntz"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == ["2022-03-13 02:00:00", "2022-03-13 03:00:00"]

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import event, events_df
from geomarts.operators.zones import nearest_zone, tag_nearest_zone
from geomarts.sources.zones import Zone, ZoneFileError, load_zones, parse_zones

# Made-up zone file rows: text columns with decimal commas and stray blanks.
ZONE_TEXT = [
    ("1", "Alpha ", "-33,9", "151,2", "Australia/Sydney"),
    ("2", " Beta", "-33,95", "151,25", None),
    ("x", "Bad id", "-30,0", "150,0", None),
    ("4", "Bad lat", "north", "150,0", None),
    ("5", "Far", "95,0", "150,0", None),
]


def test_parse_zones_quarantines_with_reasons(spark):
    df = spark.createDataFrame(ZONE_TEXT, "id string, city string, lat string, lng string, tz string")
    zones, quarantine = parse_zones(df)
    assert sorted(zones.collect()) == [(1, "Alpha", -33.9, 151.2, "Australia/Sydney"), (2, "Beta", -33.95, 151.25, None)]
    assert sorted((r.id, r.reason) for r in quarantine.collect()) == [
        ("4", "bad_lat"), ("5", "lat_out_of_range"), ("x", "bad_id")]
    with pytest.raises(ZoneFileError):
        load_zones(df, strict=True)
    assert len(load_zones(df, strict=False).zones) == 2


def test_repeated_zone_ids_fail(spark):
    df = spark.createDataFrame([("1", "A", "0", "0", None), ("1", "B", "1", "1", None)],
                               "id string, city string, lat string, lng string, tz string")
    with pytest.raises(ZoneFileError):
        load_zones(df)


def test_nearest_zone_rules(spark):
    zones = [Zone(3, "C", 0.0, 2.0, None), Zone(1, "A", 0.0, 0.0, None), Zone(2, "A2", 0.0, 0.0, None)]
    rows = [
        event(lat=0.0, lon=0.1),      # tie between zones 1 and 2: lowest id wins
        event(lat=0.0, lon=1.9),
        event(lat=60.0, lon=-120.0),  # far away still gets a zone
        event(lat=None, lon=1.0),
        event(lat=None, lon=None),
    ]
    out = nearest_zone(events_df(spark, rows), zones).collect()
    assert [r.zone_id for r in out] == [1, 3, 1, None, None]
    assert out[0].distance_km == pytest.approx(11.1194927, abs=1e-6)
    assert out[3].distance_km is None


def test_points_midway_between_centres_get_the_lower_id(spark):
    zones = [Zone(i * 5 + j + 1, "Z", -32.0 + 2 * i, 140.0 + 2 * j, None) for i in range(5) for j in range(5)]
    rows = [event(lat=-32.0 + 2 * i, lon=141.0 + 2 * j, message_id=i * 5 + j + 1) for i in range(5) for j in range(4)]
    rows += [event(lat=-31.0 + 2 * i, lon=140.0 + 2 * j, message_id=i * 5 + j + 1) for i in range(4) for j in range(5)]
    got = nearest_zone(events_df(spark, rows), zones).collect()

    def km(r, z):
        a, b = math.radians(r.lat), math.radians(z.lat)
        h = math.sin(math.radians(z.lat - r.lat) / 2) ** 2
        return h + math.cos(a) * math.cos(b) * math.sin(math.radians(z.lon - r.lon) / 2) ** 2

    assert [r.zone_id for r in got] == [min(zones, key=lambda z: (km(r, z), z.zone_id)).zone_id for r in got]
    assert all(r.zone_id == r.message_id for r in got[:20])


def test_thousands_of_zones_match_brute_force(spark):
    rng = random.Random(3)
    zones = [Zone(i + 1, f"Z{i}", rng.uniform(-90, 90), rng.uniform(-180, 180), None) for i in range(2000)]
    zones += [Zone(3000 + i, "Town", 10 + rng.gauss(0, 1e-3), 20 + rng.gauss(0, 1e-3), None) for i in range(100)]
    zones += [Zone(4000 - i, f"Same {i}", 50.0, 8.0, None) for i in range(20)]
    rows = [event(lat=rng.uniform(-90, 90), lon=rng.uniform(-180, 180)) for _ in range(300)]
    rows += [event(lat=10 + rng.gauss(0, 1e-3), lon=20 + rng.gauss(0, 1e-3)) for _ in range(100)]
    rows += [event(lat=50.0, lon=8.0), event(lat=90.0, lon=0.0), event(lat=-90.0, lon=180.0), event(lat=0.0, lon=-180.0)]

    def km(r, z):
        a, b = math.radians(r.lat), math.radians(z.lat)
        h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(z.lon - r.lon) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    unlocated = nearest_zone(events_df(spark, [event(lat=1.0), event()]), zones).collect()
    assert [(r.zone_id, r.city, r.distance_km) for r in unlocated] == [(None, None, None)] * 2
    found = nearest_zone(events_df(spark, rows), zones).collect()
    assert len(found) == len(rows)
    for r in found:
        best = min(zones, key=lambda z: (km(r, z), z.zone_id))
        assert (r.zone_id, r.city) == (best.zone_id, best.city)
        assert r.distance_km == pytest.approx(km(r, best))


def test_empty_zone_table_gives_nulls(spark):
    out = nearest_zone(events_df(spark, [event(lat=0.0, lon=0.0)]), []).collect()
    assert out[0].zone_id is None and out[0].city is None and out[0].distance_km is None


def test_tagging_keeps_rows_and_does_not_shuffle(spark, sf001):
    from geomarts.sources import tables

    ev = tables.events(spark, sf001)
    tagged = tag_nearest_zone(ev, tables.zones(spark, sf001))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert tagged.count() == ev.count()
    assert tagged.where(F.col("zone_id").isNull()).count() == ev.where(F.col("lat").isNull() | F.col("lon").isNull()).count()


def test_zone_csv_with_decimal_commas_and_cr_records(spark, scratch):
    import os

    from geomarts.sources.zones import read_zone_text

    path = os.path.join(scratch, "zones.csv")
    # Made-up zone file in the ';' dialect with CR record ends and no tz column.
    with open(path, "w", newline="") as f:
        f.write("id;city;lat;lng\r1;Alpha ;-33,9117;151,1967\r2;Beta Bay;-27,4679;153,0281\r")
    zones = load_zones(read_zone_text(spark, path, fmt="csv"))
    assert zones.zones == (Zone(1, "Alpha", -33.9117, 151.1967, None), Zone(2, "Beta Bay", -27.4679, 153.0281, None))


def test_zone_files_in_their_original_form(spark):
    from geomarts.sources.zones import zone_text_of_files

    files = [
        'id;city;lat;lng\r1;"A; B ";-33,5;151\r\r\n2; Ébène ;90;-180,0\r\n3;C;1\n4;D;x;2\n5;E;91;2\nsix;F;1;2\r   \r7;"G";"1,25";2',
        "id;city;lat;lng",
        "",
    ]
    zones, quarantine = parse_zones(zone_text_of_files(spark.createDataFrame([(f,) for f in files], "content string")))
    assert sorted(tuple(r)[:4] for r in zones.collect()) == [(1, "A; B", -33.5, 151.0), (2, "Ébène", 90.0, -180.0), (7, "G", 1.25, 2.0)]
    assert {r["id"]: r.reason for r in quarantine.collect()} == {"3": "bad_lon", "4": "bad_lat", "5": "lat_out_of_range", "six": "bad_id"}

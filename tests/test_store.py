import os

import pytest
from pyspark.sql import functions as F

from conftest import event, events_df, late_df
from geomarts.sources import store
from geomarts.sources.events import EVENT_COLUMNS, read_events, write_events_by_type


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_write_by_type_round_trip_and_refuses_existing(spark, scratch, sf001):
    from geomarts.sources import tables

    out = os.path.join(scratch, "by_type")
    ev = tables.events(spark, sf001)
    write_events_by_type(ev, out)
    back = read_events(spark, out)
    assert _rows(back.select(*EVENT_COLUMNS)) == _rows(ev.select(*EVENT_COLUMNS))
    assert os.path.isdir(os.path.join(out, "event_type=message"))
    with pytest.raises(Exception):
        write_events_by_type(ev, out)


def test_merge_is_idempotent(spark, scratch):
    import datetime as dt

    base = [event(message_id=1, sender=1, text=" Hi "), event(message_id=1, sender=1, text=" Hi "), event("subscription", user=5, channel=9)]
    t1, t2 = dt.datetime(2022, 7, 1), dt.datetime(2022, 7, 2)
    late = [
        (*event(message_id=1, sender=1, text=" Hi "), t1),     # already held
        (*event(message_id=1, sender=1, text=" hi "), t1),     # differs in case: new
        (*event(message_id=3, sender=2), t2),
        (*event(message_id=3, sender=2), t1),                  # same event twice: earliest load
        (*event("subscription", user=5, channel=None), t1),    # NULL differs from 9: new
    ]
    root = os.path.join(scratch, "store")
    store.init_store(events_df(spark, base), root)
    store.merge_batch(spark, late_df(spark, late), root, "b1")
    first = store.read_store(spark, root).select(*store.STORE_COLUMNS)
    first_rows = _rows(first)
    assert len(first_rows) == 6
    assert first.where(F.col("loaded_at").isNull()).count() == 3
    got = {(r.event.message_id, r.event.message, r.loaded_at) for r in first.where(F.col("loaded_at").isNotNull()).collect()}
    assert got == {(1, " hi ", t1), (3, None, t1), (None, None, t1)}
    store.merge_batch(spark, late_df(spark, late), root, "b1")
    assert _rows(store.read_store(spark, root).select(*store.STORE_COLUMNS)) == first_rows
    store.merge_batch(spark, late_df(spark, late), root, "b2")
    assert store.read_store(spark, root).count() == 6


def test_users_mart_update_is_restartable(spark, scratch, sf001):
    from geomarts.plans import incremental, marts
    from geomarts.sources import tables, versioned
    from geomarts.sources.events import MESSAGE

    zones = tables.zones(spark, sf001)
    base = tables.events(spark, sf001, event_type=MESSAGE)
    late = tables.late_events(spark, sf001, event_type=MESSAGE).select(*EVENT_COLUMNS)
    root = os.path.join(scratch, "users_versions")
    versioned.write_version(marts.users_mart(base, zones), root, 1)
    incremental.apply_users_delivery(spark, root, 2, base.unionByName(late), late, zones)
    first = _rows(versioned.read_latest(spark, root))
    incremental.apply_users_delivery(spark, root, 2, base.unionByName(late), late, zones)
    assert _rows(versioned.read_latest(spark, root)) == first
    assert versioned.committed_versions(spark, root) == [1, 2]
    rebuilt = _rows(marts.users_mart(base.unionByName(late), zones))
    assert first == rebuilt


def test_merge_compares_rows_without_a_day_and_reads_only_the_batch_days(spark):
    import datetime as dt

    def undated(r):
        return (r[0], None, *r[2:])

    held = events_df(spark, [undated(event(message_id=1)), event(message_id=2), event(message_id=3, date="2022-02-02")])
    t = dt.datetime(2022, 7, 1)
    late = [(*undated(event(message_id=1)), t), (*undated(event(message_id=2)), t), (*event(message_id=2), t)]
    got = store.new_rows(late_df(spark, late), held).collect()
    assert [(r.event.message_id, r.date) for r in got] == [(2, None)]

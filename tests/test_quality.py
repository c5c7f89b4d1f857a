from conftest import event, events_df
from geomarts.operators.quality import duplicate_report, split_bad_events, unlocated_share


def test_quarantine_reasons(spark):
    rows = [
        event(datetime="2022-01-01 10:00:00", lat=1.0, lon=1.0, sender=1),   # clean
        event(datetime="", lat=1.0, lon=None, sender=None),                   # three failures
        event(datetime="2022-02-30 00:00:00", lat=95.0, lon=1.0, sender=2),   # two failures
        event("subscription", user=3, channel=None, lat=1.0, lon=1.0),
        event("reaction", lat=0.0, lon=181.0),
    ]
    clean, bad = split_bad_events(events_df(spark, rows))
    assert clean.count() == 1
    got = sorted((r.event_type, r.reason) for r in bad.collect())
    assert got == sorted([
        ("message", "bad_datetime"), ("message", "half_located"), ("message", "no_sender"),
        ("message", "bad_datetime"), ("message", "out_of_range"),
        ("subscription", "no_subscription_key"), ("reaction", "out_of_range"),
    ])


def test_duplicates_and_unlocated(spark):
    a = event(message_id=1, sender=1, lat=1.0, lon=2.0)
    b = event(message_id=2, sender=1, text=None)
    rows = [a, a, a, b, event("reaction", lat=1.0)]
    df = events_df(spark, rows)
    dup = {r.event_type: r for r in duplicate_report(df).collect()}
    assert (dup["message"].rows, dup["message"].distinct_rows, dup["message"].extra_copies, dup["message"].max_copies) == (4, 2, 2, 3)
    share = {r.event_type: r for r in unlocated_share(df).collect()}
    assert (share["message"].unlocated, share["message"].half_located, share["message"].unlocated_share) == (1, 0, 0.25)
    assert (share["reaction"].unlocated, share["reaction"].half_located) == (1, 1)

"""Zones mart across a month boundary, on made-up events in one zone."""

import datetime as dt

from conftest import event, events_df
from geomarts.operators.activity import tagged_events, zones_mart
from geomarts.sources.zones import Zone

ZONE = [Zone(7, "Z", 0.0, 0.0, None)]


def _events(spark):
    p = dict(lat=0.01, lon=0.01)
    return events_df(spark, [
        event(date="2024-01-30", message_id=1, sender=9, **p),
        event(date="2024-02-01", message_id=2, sender=9, **p),
        event("reaction", date="2024-02-01", message_id=2, **p),
        event("subscription", date="2024-02-06", user=9, channel=1, **p),
        event("subscription", date="2024-02-07", user=9, channel=1, **p),
    ])


def test_month_boundary(spark):
    rows = {(r.month, r.week): r for r in zones_mart(tagged_events(_events(spark), ZONE)).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    w1, w2 = dt.date(2024, 1, 29), dt.date(2024, 2, 5)
    assert set(rows) == {(jan, w1), (feb, w1), (feb, w2)}
    a, b, c = rows[(jan, w1)], rows[(feb, w1)], rows[(feb, w2)]
    assert (a.week_message, a.week_reaction, a.week_subscription, a.week_user) == (2, 1, 0, None)
    assert (a.month_message, a.month_reaction, a.month_subscription, a.month_user) == (1, 0, 0, None)
    assert (b.week_message, b.week_reaction, b.week_subscription, b.week_user) == (2, 1, 0, 1)
    assert (b.month_message, b.month_reaction, b.month_subscription, b.month_user) == (1, 1, 2, 1)
    assert (c.week_message, c.week_reaction, c.week_subscription, c.week_user) == (0, 0, 2, None)
    assert (c.month_message, c.month_reaction, c.month_subscription, c.month_user) == (1, 1, 2, None)


def test_filled_user_counts(spark):
    rows = {(r.month, r.week): r for r in zones_mart(tagged_events(_events(spark), ZONE), fill_gaps=True).collect()}
    c = rows[(dt.date(2024, 2, 1), dt.date(2024, 2, 5))]
    assert (c.week_user, c.month_user) == (0, 1)
    a = rows[(dt.date(2024, 1, 1), dt.date(2024, 1, 29))]
    assert (a.week_user, a.month_user) == (1, 0)

"""Plan checks: pruning reaches the scan, no Python and no cross joins."""

from geomarts.plans import ingest, marts, mobility
from geomarts.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_read_prunes_the_partition(spark, scratch, sf001):
    import os

    from geomarts.sources.events import message_events, read_events, write_events_by_type

    root = os.path.join(scratch, "pruned")
    write_events_by_type(tables.events(spark, sf001), root)
    plan = _plan(message_events(read_events(spark, root, event_type="message")))
    assert "PartitionFilters: [isnotnull(event_type" in plan and "(event_type#" in plan
    assert "message)" in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(mobility.distinct_senders(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "message_from" in read_schema and "message:" not in read_schema and "reaction_type" not in read_schema


def test_marts_stay_on_the_jvm_without_cross_joins(spark, sf001):
    ev, zs = tables.events(spark, sf001), tables.zones(spark, sf001)
    for df in (marts.users_mart(ev, zs), marts.zones_mart(ev, zs), marts.friends_mart(ev, zs), ingest.quarantine_bad_events(spark, sf001)):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_trail_windows_are_partitioned_by_chunk(spark, sf001):
    from geomarts.operators import trails

    msgs = trails.located_messages(tables.events(spark, sf001), tables.zones(spark, sf001))
    plan = _plan(trails.city_steps(msgs))
    assert "hashpartitioning(user_id#" in plan and "_chunk0#" in plan and "_chunk1#" in plan

"""geomarts: Spark-native analytics for geo-tagged social-network event logs.

The library tags events with their nearest zone (town centre), follows each
user's trail of messages through cities, counts activity per zone and period,
and recommends nearby co-subscribers as friends.  Everything is expressed with
the DataFrame API so that Catalyst plans it and Spark distributes it.

Subpackages:

* ``functions`` -- column expressions (great-circle distance, datetime parsing,
  calendar buckets, keyed sampling hashes).
* ``sources`` -- readers and writers for the zone file, the event log, the
  event store and the marts.
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks.
* ``plans`` -- the marts and the named jobs that run over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

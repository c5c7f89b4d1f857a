"""Readers and writers: the zone file, the event log, the event store, marts."""

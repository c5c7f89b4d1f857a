"""Marts and named jobs.

Every job function takes ``(spark, data_dir)``: ``data_dir`` is a folder that
holds ``geo_events.parquet``, ``geo_events_late.parquet`` and
``geo_cities.parquet``.  Jobs return a DataFrame; jobs that write tables
write under a fresh folder of the session's work directory (see
``geomarts.plans.workspace``) and return what they wrote, read back.
"""

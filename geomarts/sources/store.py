"""The event store: the event log as delivered, batch by batch.

Layout: ``<root>/batch=<id>/v=<n>-<attempt>/event_type=<type>/part-*.parquet``.
Each batch is one delivery, kept as a versioned table (see
``sources.versioned``).  A merge writes only the rows the store does not hold
yet, as a new attempt of its own batch; readers take each batch's newest
committed attempt.  Re-running the same batch recomputes the same rows (the
batch's own rows are not compared against) and writes them as a newer
attempt, so a rerun inserts nothing new, and a stopped run leaves only an
uncommitted attempt that readers ignore.  Nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.sources import versioned
from geomarts.sources.events import EVENT_COLUMNS, LATE_EVENT_SCHEMA, PAYLOAD_SCHEMA

STORE_COLUMNS = EVENT_COLUMNS + ["loaded_at"]
BASE_BATCH = "base"

# Row identity: every payload field, the day, the position and the type.
# Doubles are compared by value (Spark normalises -0.0 and NaN in join keys).
_KEY_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]


def _flat_keys(df: DataFrame, prefix: str) -> DataFrame:
    """The identity columns of ``df`` as flat columns named ``prefix + name``."""
    e = F.col("event")
    return df.select(
        *[e[f].alias(prefix + f) for f in _KEY_FIELDS],
        *[F.col(c).alias(prefix + c) for c in ("date", "lat", "lon", "event_type")],
    )


def _key_names() -> list[str]:
    return _KEY_FIELDS + ["date", "lat", "lon", "event_type"]


def distinct_with_first_load(batch: DataFrame) -> DataFrame:
    """One row per distinct event of a delivery, ``loaded_at`` its earliest copy's."""
    return batch.groupBy(*EVENT_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))


def new_rows(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct rows of ``batch`` that equal no row of ``store``.

    Rows compare on every payload field, the date, the position and the
    type, NULLs equal to NULLs, text exactly.  Equal rows are filed under the
    same day, so of ``store`` only the batch's days are read.
    """
    cand = distinct_with_first_load(batch)
    days = [r["date"] for r in batch.select("date").distinct().collect()]
    filed = F.col("date").isin([d for d in days if d is not None])
    held = _flat_keys(store.where(filed | F.col("date").isNull() if None in days else filed), "s_")
    flat = cand.select(
        *EVENT_COLUMNS,
        "loaded_at",
        *[F.col("event")[f].alias("b_" + f) for f in _KEY_FIELDS],
        *[F.col(c).alias("b_" + c) for c in ("date", "lat", "lon", "event_type")],
    )
    cond = [flat["b_" + k].eqNullSafe(held["s_" + k]) for k in _key_names()]
    return flat.join(held, cond, "left_anti").select(*STORE_COLUMNS)


def _batch_paths(spark: SparkSession, root: str, exclude_batch: str | None) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    paths = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch=") and name != f"batch={exclude_batch}":
            latest = versioned.latest_path(spark, st.getPath().toString())
            if latest:
                paths.append(latest)
    return sorted(paths)


def read_store(spark: SparkSession, root: str, exclude_batch: str | None = None) -> DataFrame:
    """All rows of the store: ``event, date, lat, lon, event_type, loaded_at,
    batch``, from each batch's newest committed attempt.  ``exclude_batch``
    leaves one batch out."""
    schema = T.StructType(LATE_EVENT_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    paths = _batch_paths(spark, root, exclude_batch)
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    return df.select(*[f.name for f in schema.fields])


def write_batch(rows: DataFrame, root: str, batch_id: str) -> None:
    """Write ``rows`` as a new attempt of one batch, partitioned by type."""
    versioned.write_version(rows.select(*STORE_COLUMNS), os.path.join(root, f"batch={batch_id}"), partition_by=["event_type"])


def init_store(events: DataFrame, root: str) -> None:
    """Start a store from the event log as it is (``loaded_at`` NULL), repeats kept."""
    write_batch(events.select(*EVENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("loaded_at")), root, BASE_BATCH)


def merge_batch(spark: SparkSession, late: DataFrame, root: str, batch_id: str) -> None:
    """Upsert a late delivery: write its rows the store does not hold yet."""
    held = read_store(spark, root, exclude_batch=batch_id)
    write_batch(new_rows(late, held), root, batch_id)

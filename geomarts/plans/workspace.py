"""Where jobs write their tables and checkpoints.

On a cluster this must be shared storage, never a machine-local folder.  The
folder comes from the session: ``spark.geomarts.workDir`` when set, else the
cluster's ``spark.checkpoint.dir``.  Only a session that runs in one process
(``local[...]``) may have neither; it then uses the SQL warehouse folder.
Every run takes a new sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The folder for work tables; refuses to guess one on a cluster."""
    conf = spark.conf
    for key in ("spark.geomarts.workDir", "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError(
            "set spark.checkpoint.dir (or spark.geomarts.workDir) to a folder that the driver and all executors share"
        )
    return conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path ``<root>/geomarts/<name>/<unique>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(work_root(spark), "geomarts", name, f"{stamp}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new work table and return it read back.

    This cuts the lineage at storage that every executor can reach, fixes
    values that a repeated task could compute differently, and forgets the
    partitioning, so a later join shuffles both its sides and adaptive
    execution can split a skewed key.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a reliable checkpoint folder if it has none.

    The configured ``spark.checkpoint.dir`` is used as it is; only when it is
    unset is a folder under the work root chosen.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_root(spark), "geomarts", "checkpoints"))


def utc_now_literal() -> str:
    """The current UTC time as ``yyyy-MM-dd HH:mm:ss.ffffff`` text."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")

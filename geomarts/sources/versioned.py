"""Tables kept as a series of complete versions.

A table that is replaced or updated (a mart rebuilt every run, a mart after a
late delivery, a stream's keyed result) is kept as complete versions, each
in its own new folder ``<root>/v=<number>-<attempt>``.  Nothing is ever
deleted or overwritten: a new version is written beside the old ones, and
readers take the newest committed version (the one whose ``_SUCCESS``
marker exists), so they always see one whole version and never a
half-written one.

Update ``n`` reads the newest version before ``n``, replaces the rows whose
keys it carries and writes version ``n``.  Re-running update ``n`` after a
failure writes another attempt of version ``n`` from the same inputs; the
newest attempt wins and has the same content, so a restart neither loses
nor doubles updates.  Old versions can be expired by the table's owner.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and host, as its file system writes it."""
    _, p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def _committed(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """``(version, commit time, path)`` of every committed attempt."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(_PREFIX)):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if fs.exists(marker):
            version = int(name[len(_PREFIX):].split("-", 1)[0])
            out.append((version, fs.getFileStatus(marker).getModificationTime(), st.getPath().toString()))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers with at least one committed attempt, ascending."""
    return sorted({v for v, _, _ in _committed(spark, root)})


def newest_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of the newest committed attempt of every version."""
    return {version: path for version, _, path in _committed(spark, root)}


def latest_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed version (older than ``before`` if given)."""
    found = [c for c in _committed(spark, root) if before is None or c[0] < before]
    return found[-1][2] if found else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when there is none."""
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def read_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The newest committed version older than ``version``, or None."""
    path = latest_path(spark, root, before=version)
    return spark.read.parquet(path) if path else None


def next_version() -> int:
    """A version number that grows with wall-clock time (microseconds)."""
    return time.time_ns() // 1000


def write_version(
    df: DataFrame,
    root: str,
    version: int | None = None,
    files: int | None = None,
    sort_by: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as a new attempt of ``version`` (default: a new version).

    ``files`` bounds the number of files with a final ``repartition``;
    ``sort_by`` writes one file sorted by those columns.  The attempt goes to
    a folder that did not exist before, so no existing data is touched.
    Returns that folder.
    """
    version = next_version() if version is None else version
    path = os.path.join(root, f"{_PREFIX}{version:020d}-{uuid.uuid4().hex[:12]}")
    if sort_by:
        df = df.repartition(1).sortWithinPartitions(*sort_by)
    elif files is not None:
        df = df.repartition(files)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_keys(old: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``old`` with every row whose keys appear in ``new`` replaced by ``new``'s rows.

    ``new`` may hold several rows per key (for example every stay of a
    user); all of ``old``'s rows for those keys are dropped.
    """
    if old is None:
        return new
    touched = new.select(*keys).distinct()
    return old.join(touched, list(keys), "left_anti").unionByName(new)


def upsert(batch: DataFrame, version: int, root: str, keys: Sequence[str], files: int | None = None) -> None:
    """Write version ``version``: the previous version with the batch's
    keys replaced by the batch's rows."""
    old = read_before(batch.sparkSession, root, version)
    write_version(replace_keys(old, batch, keys), root, version, files=files)

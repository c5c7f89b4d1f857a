"""Deterministic hashes for keyed sampling that other engines can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_u32(key) -> Column:
    """First 8 hex digits of MD5 of the key's decimal text, as an unsigned int.

    The value lies in [0, 2^32) and is returned as a bigint.  NULL keys give
    NULL.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(key.cast("string"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")

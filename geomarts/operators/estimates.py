"""Approximate answers with stated error bounds, for quick looks at big data.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches map-side, so memory per group is fixed however large the
group.  Sampled estimates scale counts from a Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.sources.events import MESSAGE, REACTION, SUBSCRIPTION

# Relative standard deviation of the distinct-count sketches.  At 1%, a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, keys: list[str], value: str, name: str, rows: str) -> DataFrame:
    """Exact row count and estimated distinct ``value`` per group."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).alias(name), F.count(F.lit(1)).alias(rows)
    )


def approx_stay_quantiles(stays: DataFrame) -> DataFrame:
    """``city, stays, p50_days, p90_days`` over stays per city."""
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return stays.groupBy("city").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "city", "stays", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days")
    )


def sampled_period_counts(tagged: DataFrame, fraction: float = 0.05, seed: int | None = None) -> DataFrame:
    """Monthly per-zone counts estimated from a Bernoulli sample of rows.

    Each located row is kept independently with probability ``fraction``;
    estimates are the kept counts divided by ``fraction``.
    """
    kept = tagged.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = F.lit(1.0 / fraction)
    return kept.groupBy("month", "zone_id").agg(
        *[
            F.round(F.count_if(F.col("event_type") == F.lit(t)) * scale).cast("bigint").alias(f"est_{t}s")
            for t in (MESSAGE, REACTION, SUBSCRIPTION)
        ]
    )

"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs``, with the same columns; the last returns packed token sequences.
``run`` applies them in order and stores each stage's result for the next.
Every stage sets the session to hand documents to Python in small batches.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from geomarts.plans.workspace import materialize
from geomarts.sources.tables import table_path


#: Documents in a batch.  They are long, and Spark and its Python worker each hold a batch going in and one coming out.
DOCUMENTS_AT_ONCE = 1_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage``, with at most ``DOCUMENTS_AT_ONCE`` rows in a batch from then on, as results are computed later."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely of the best grade than not."""
    ratings = quality.grades_of_labels(spark.read.parquet(table_path(data_dir, "labels")))
    rated = quality.rate(docs, quality.fit_ratings(docs, ratings, n_grades=3), docs.columns)
    return rated.where(F.element_at("tails", -1) >= 0.5).select("row.*")


@in_small_batches
def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


@in_small_batches
def distinct_in_substance(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return near_dedup.drop_near_copies(docs)


@in_small_batches
def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


@in_small_batches
def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids and their place in sequences of 1024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(materialize(packing.cut_documents(docs, path, end_id=2), "pieces"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", distinct_in_substance),
    ("benchmark passages", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

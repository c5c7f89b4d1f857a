"""The text operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import (
    alignment,
    chat,
    decontaminate,
    exact_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    resampling,
    sharding,
    simhash,
    token_counts,
    warc,
)
from geomarts.plans.workspace import materialize
from geomarts.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = decontaminate.find_passages(docs, items, ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        decontaminate.marked_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("spans"), F.col("n_words")).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens go in sequences of 1024.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_documents(_table(spark, data_dir, "documents"), path, end_id=2)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "piece_key")
    return packing.pack(materialize(pieces, "pieces"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Length of every document: ``doc_id, n_bytes, n_tokens, over_limit``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in random order in shards of equal row counts.

    ``doc_id, size`` (UTF-8 bytes plus 1)``, text_crc32, law, shard, slot, grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), shards).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 80 % of their word pairs, as groups: ``doc_id, n_shingles, component_id, kept``."""
    return near_dedup.near_groups(_table(spark, data_dir, "documents"), shingle=2).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to web archives and read back from them.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    folder = warc.write_archives(warc.page_records(_table(spark, data_dir, "pages")))
    records = warc.read_archives(warc.normalise(spark, folder))
    whole = F.col("record_type") == "response"
    return records.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        F.when(whole, F.length("payload").cast("long")).otherwise(F.col("full_length")).alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as training texts, measured on what is read back.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    texts = materialize(chat.conversations(materialize(chat.threads_of_turns(turns), "messages")), "conversations")
    turns_read = chat.read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns_read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.read_loss(F.col("formatted"), F.col("loss"))
    return texts.select(
        F.col("thread").alias("conv_id"),
        F.size(turns_read).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``; the counts and
    the digest are of the fixed patterns, ``spans`` lists all as ``kind:start:end``.
    """
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: ``doc_id, expected_grade`` (0 toxic, 1 poor, 2 good)``, good, kept``."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_ratings(docs, quality.grades_of_labels(_table(spark, data_dir, "labels")), n_grades=3)
    good = F.element_at("tails", -1)
    return quality.rate(docs, model, ["doc_id"]).select("row.doc_id", "expected_grade", good.alias("good"), (good >= 0.5).alias("kept"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, n_overlaps``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    found = alignment.align_documents(_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    key = F.monotonically_increasing_id().alias("key")
    found = materialize(found.select(key, "row.doc_id", "n_a", "n_b", "n_groups", "n_overlaps", digest, "pairs", "times"), "aligned")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    joined = found.join(alignment.sum_link_counts(found), "key", "left")
    return joined.select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256", "n_overlaps")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints differ in three bits or fewer, as groups: ``doc_id, fingerprint, component_id``."""
    found = simhash.simhash_groups(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), simhash.hexadecimal("fp").alias("fingerprint"), "component_id")


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's.

    ``doc_id, n_features, weight, score, rank`` (null: not drawn).
    """
    docs = _table(spark, data_dir, "documents")
    gains = resampling.bucket_gains(resampling.bucket_totals(docs), resampling.bucket_totals(_table(spark, data_dir, "benchmark")))
    drawn = resampling.draw(resampling.weigh(docs, gains))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")

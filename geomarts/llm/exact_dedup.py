"""Exact de-duplication by naming blocks of text.

Every text is cut into blocks of a fixed number of characters.  Equal blocks
get one integer name, different blocks different names: sorting brings equal
blocks together, and the least occurrence number among them is the name.
Adjacent names are then paired and the pairs named the same way, halving a
text's length each round, until one name is left.  Two texts have the same
name after the same number of rounds exactly when they are equal; no hash
decides equality.

Text crosses the network once, in the first round; later rounds move
integers.  A block that holds more than a fixed share of all rows is spread
over several sort groups first, and the few names it gets are then merged.
Everything runs as built-in Spark functions.

Defined results: a null text counts as empty; empty texts are equal to each
other; rows that repeat an id are rows of their own; an empty table gives an
empty result; other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.plans.workspace import materialize

BLOCK_CHARS = 4096

#: A block is spread over several sort groups when it holds more than one in
#: so many documents; at most so many blocks can.
HOT_SHARE = 256


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"  # single spaces stay as they are
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _blocks(text: Column, size: int) -> Column:
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _name_blocks(rows: DataFrame, documents: int) -> DataFrame:
    """Replace the column ``block`` by an integer ``name``."""
    share = max(documents // HOT_SHARE, 1000)
    counts = rows.groupBy(F.xxhash64("block").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.where(F.col("n") > share).orderBy(F.desc("n")).limit(HOT_SHARE).collect()
    salt = F.lit(0)
    if hot:
        groups = F.create_map(*[F.lit(x) for r in hot for x in (r["h"], -(-r["n"] // share))])
        salt = F.coalesce(F.pmod(F.xxhash64("occurrence"), groups[F.xxhash64("block")]), F.lit(0))
    least = F.min("occurrence").over(Window.partitionBy("block", "salt"))
    named = rows.withColumn("salt", salt).withColumn("name", least)
    if not hot:
        return materialize(named.drop("block", "salt"), "block_names")
    spread = F.xxhash64("block").isin([r["h"] for r in hot]) & (F.col("name") == F.col("occurrence"))
    named = materialize(named.withColumn("block", F.when(spread, F.col("block"))).drop("salt"), "block_names")
    # One row for each sort group of the few hot blocks.
    groups = named.where(F.col("block").isNotNull()).select("block", F.col("name").alias("of"))
    one = groups.join(groups.groupBy("block").agg(F.min("of").alias("merged")), "block").select("of", "merged")
    merged = named.join(F.broadcast(one), named["name"] == one["of"], "left")
    return merged.withColumn("name", F.coalesce("merged", "name")).drop("block", "of", "merged")


def _name_pairs(rows: DataFrame) -> DataFrame:
    """Halve every text: adjacent names become one name."""
    at = F.col("pos") % 2
    pairs = rows.groupBy("row", "id", "sha256", "blocks", F.floor(F.col("pos") / 2).alias("pos")).agg(
        F.min("occurrence").alias("occurrence"),
        F.max(F.when(at == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(at == 1, F.col("name"))), F.lit(-1)).alias("right"),
    )
    pairs = materialize(pairs.withColumn("blocks", F.ceil(F.col("blocks") / 2)), "block_pairs")
    names = pairs.groupBy("left", "right").agg(F.min("occurrence").alias("name"))
    return materialize(pairs.join(materialize(names, "pair_names"), ["left", "right"]).drop("left", "right"), "block_names")


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``id, sha256, rounds, name``.

    Rows have equal normalised texts exactly when ``(rounds, name)`` is equal.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")
    )
    cut = texts.select("row", "id", F.sha2("text", 256).alias("sha256"), _blocks(F.col("text"), block_chars).alias("b"))
    rows = cut.select("row", "id", "sha256", F.size("b").cast("long").alias("blocks"), F.posexplode("b").alias("pos", "block"))
    rows = rows.withColumn("pos", F.col("pos").cast("long")).withColumn("occurrence", F.monotonically_increasing_id())
    rows = _name_blocks(rows, docs.count())
    longest = rows.agg(F.max("blocks")).first()[0] or 1
    done, rounds = [], 0
    while True:
        one = rows.where(F.col("blocks") == 1) if longest > 1 else rows
        done.append(one.select("id", "sha256", F.lit(rounds).alias("rounds"), "name"))
        if longest == 1:
            break
        rows = _name_pairs(rows.where(F.col("blocks") > 1))
        longest, rounds = -(-longest // 2), rounds + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the least id stays (a null id only when all
    are null).  Rows that repeat both id and text are all marked alike.
    """
    rows = text_identities(docs, id_col, text_col, block_chars)
    groups = rows.groupBy("rounds", "name").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    out = rows.join(materialize(groups, "copy_groups"), ["rounds", "name"])
    return out.select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text an earlier id has.

    Of rows that repeat both id and text one stays.
    """
    marks = mark_copies(docs, id_col, text_col, block_chars).where("kept").select("id", "text_sha256", "group_size")
    keep = materialize(marks.groupBy("id", "text_sha256").agg(F.count(F.lit(1)).alias("repeats")), "kept_texts")
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("r"))
    sha = F.sha2(normalised(F.col("r")[text_col]), 256)
    same = F.col("r")[id_col].eqNullSafe(keep["id"]) & (sha == keep["text_sha256"])
    found = rows.join(keep, same)
    once = found.where("repeats = 1").select("r")
    repeated = found.where("repeats > 1").groupBy("id", "text_sha256").agg(F.first("r").alias("r")).select("r")
    return once.unionByName(repeated).select("r.*")

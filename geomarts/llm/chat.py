"""Formatting reply trees as conversations for training.

Messages answer each other, so a thread is a tree.  Every path from its first
message to a message without answers is a possible conversation.  Self-joins
list them: each round doubles how far up a path reaches, so threads of any
depth take few rounds.  A thread's paths are ranked by their mean score, and
the best become training texts.

A text marks turns with control strings.  Where a message itself holds the
start of one, a bar is added to it, which reading takes out again, so no
message can open or close a turn and every message comes back as it was.

Defined results: a null text or role is empty; a message without a thread is in
no conversation; a reply to a missing message
begins a path; messages whose replies run in a circle are left out; of equal
scores the path with the least last message is better; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.plans.workspace import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def paths(messages: DataFrame) -> DataFrame:
    """Every path of every thread: ``thread, leaf, id, up`` (steps from the leaf).

    ``messages`` has ``thread, id, parent``; ids are unique in a thread.
    """
    nodes = messages.select("thread", "id")
    replies = messages.select("thread", "id", F.col("parent").alias("above"))
    jump = materialize(replies.join(nodes.toDF("thread", "above"), ["thread", "above"], "left_semi").select("thread", "id", "above"), "replies")
    leaves = nodes.join(jump.select("thread", F.col("above").alias("id")), ["thread", "id"], "left_anti")
    total, jumps = messages.count(), []
    while not jump.isEmpty() and 1 << len(jumps) <= total:
        jumps.append(jump)
        higher = jump.toDF("thread", "above", "top")
        jump = materialize(jump.join(higher, ["thread", "above"]).select("thread", "id", F.col("top").alias("above")), "replies")
    # More steps up than there are messages: a circle.
    leaves = leaves.join(jump.select("thread", "id"), ["thread", "id"], "left_anti")
    found = materialize(leaves.select("thread", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up")), "paths")
    for k, jump in enumerate(jumps):
        higher = found.join(jump, ["thread", "id"]).select("thread", "leaf", F.col("above").alias("id"), (F.col("up") + (1 << k)).alias("up"))
        found = materialize(found.unionByName(higher), "paths")
    return found


def conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` paths of each thread as training texts.

    ``messages`` has ``thread, id, parent, role, text, score``.  Returns
    ``thread, rank, n_turns, formatted`` and ``loss``: the spans (``start,
    length`` in characters, from 0) of what the assistant says.
    """
    turns = paths(messages).join(messages.drop("parent"), ["thread", "id"])
    scores = turns.groupBy("thread", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
    rank = F.row_number().over(Window.partitionBy("thread").orderBy(F.desc("mean"), "leaf"))
    chosen = materialize(scores.withColumn("rank", rank).where(F.col("rank") <= best).drop("mean"), "best_paths")
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(OPEN), _escaped(role), F.lit("\n"))
    turn = F.struct((-F.col("up")).alias("at"), head.alias("head"), _escaped(F.coalesce("text", F.lit(""))).alias("said"), (F.col("role") == "assistant").alias("loss"))
    whole = turns.join(chosen, ["thread", "leaf"]).groupBy("thread", "rank").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    spans = F.aggregate(
        "t",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["said"]) + len(CLOSE)).alias("at"),
            F.when(
                F.coalesce(t["loss"], F.lit(False)),
                F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(t["head"])).alias("start"), F.length(t["said"]).cast("long").alias("length")))),
            ).otherwise(a["spans"]).alias("spans"),
        ),
    )["spans"]
    text = F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["said"], F.lit(CLOSE))), "")
    return whole.select("thread", "rank", F.size("t").cast("long").alias("n_turns"), text.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role, text``) of a training text."""
    parts = F.split(formatted, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        role = _unescaped(F.substring_index(part, "\n", 1))
        # A backslash in a role is doubled, so an odd one begins a line break.
        role = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
        start = F.length(F.substring_index(part, "\n", 1)) + 2
        text = F.substr(part, start, F.length(part) - start + 1 - len(CLOSE))
        return F.struct(role.alias("role"), _unescaped(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """Everything under the loss mask, as it was said."""
    return F.array_join(F.transform(loss, lambda s: _unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def threads_of_turns(rows: DataFrame, thread_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Conversations with numbered turns as ``messages``: every turn answers the one before.

    Turns that repeat a number follow each other by role and text.
    """
    order = Window.partitionBy(thread_col).orderBy(turn_col, "role", "text")
    rows = rows.select(F.col(thread_col).alias("thread"), F.row_number().over(order).cast("long").alias("id"), "role", "text")
    return rows.select("thread", "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))

"""How users take part: reactions they draw and give, and whether they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import month_start
from geomarts.operators.skew import grid_join
from geomarts.plans.workspace import materialize
from geomarts.sources.events import MESSAGE, REACTION


def user_engagement(events: DataFrame) -> DataFrame:
    """One row per user who sent a message or gave a reaction.

    Columns: ``user_id, messages, reactions_received, likes, dislikes,
    reactors, reactions_given``.  A reaction goes to every sender of a message
    with its id, once per sender however often the message row repeats;
    ``reactors`` counts the different users behind a sender's reactions.

    Reactions are counted by message, user and kind before they meet the
    messages, and the reactions to a very popular message are spread over
    several tasks.
    """
    e = F.col("event")
    sent = events.where((F.col("event_type") == MESSAGE) & e["message_from"].isNotNull())
    sent = sent.groupBy(e["message_id"].alias("message_id"), e["message_from"].alias("user_id")).agg(F.count(F.lit(1)).alias("messages"))
    sent = materialize(sent, "sent_messages")
    kind = F.lower(e["reaction_type"]).alias("kind")
    given = events.where(F.col("event_type") == REACTION).groupBy(e["message_id"].alias("message_id"), e["reaction_from"].alias("reactor"), kind)
    given = materialize(given.agg(F.count(F.lit(1)).alias("n")), "given_reactions")
    senders = sent.where(F.col("message_id").isNotNull()).select("message_id", "user_id")
    drawn = grid_join(given.where(F.col("message_id").isNotNull()), senders, ["message_id"], ["reactor", "kind"], ["user_id"])
    of_kind = [F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k + "s") for k in ("like", "dislike")]
    drawn = drawn.groupBy("user_id", "reactor").agg(F.sum("n").alias("reactions_received"), *of_kind)
    totals = [F.sum(c).alias(c) for c in ("reactions_received", "likes", "dislikes")]
    parts = [
        sent.groupBy("user_id").agg(F.sum("messages").alias("messages")),
        drawn.groupBy("user_id").agg(*totals, F.count("reactor").alias("reactors")),
        given.where(F.col("reactor").isNotNull()).groupBy(F.col("reactor").alias("user_id")).agg(F.sum("n").alias("reactions_given")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.groupBy("user_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows.columns if c != "user_id"])


def monthly_retention(messages: DataFrame) -> DataFrame:
    """Of the users who started in each month, how many write in each later one.

    ``messages`` has ``user_id`` and ``date``.  Returns ``cohort, month, users,
    active, share`` for every month up to the latest with any message, also
    those in which none of the cohort wrote.
    """
    known = messages.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    months = known.groupBy("user_id").agg(F.collect_set(month_start("date")).alias("months"))  # few: one for each month
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = materialize(active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")), "active_months")
    latest = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    starts = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("users"))
    grid = starts.select("cohort", F.explode(F.sequence("cohort", latest, F.expr("interval 1 month"))).alias("month"), "users")
    found = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select("cohort", "month", "users", found.alias("active"), (found / F.col("users")).alias("share"))

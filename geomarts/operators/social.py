"""The social graph: subscriptions, contacts, co-subscribers and friends.

Edges are reduced (distinct, with multiplicities) before any join.  The
friend recommendation joins on proximity first, because pairs within 1 km are
far fewer than pairs that share a channel, checks shared channels where the
pairs meet, and removes contacts with an anti join.  All pairs that have
something in common are counted by ``common_items`` without shuffling pairs;
skewed join inputs (frequent recipients) are split at run time by adaptive
query execution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.operators.overlap import common_items
from geomarts.operators.sequence import CHUNK_ID_BITS, with_position
from geomarts.operators.skew import grid_join
from geomarts.plans.workspace import materialize
from geomarts.sources.events import MESSAGE

#: Contacts of a user from which on the channels of these are spread over many tasks.
BUSY = 20_000

#: Channels of contacts that a task ranks at once, about, and rows that it returns at once.
CHANNELS_PER_TASK = 2_000_000
ROWS_AT_ONCE = 100_000


def subscription_edges(events: DataFrame) -> DataFrame:
    """``subscriber, channel, subscriptions``: who subscribes to which
    channel and with how many rows.  Any event type qualifies when both the
    subscriber and the channel are present."""
    e = F.col("event")
    return (
        events.where(e["user"].isNotNull() & e["subscription_channel"].isNotNull())
        .groupBy(e["user"].alias("subscriber"), e["subscription_channel"].alias("channel"))
        .agg(F.count(F.lit(1)).alias("subscriptions"))
    )


def contact_rows(events: DataFrame) -> DataFrame:
    """Messages with both a sender and a recipient: ``sender, recipient``."""
    e = F.col("event")
    return events.where(
        (F.col("event_type") == F.lit(MESSAGE)) & e["message_from"].isNotNull() & e["message_to"].isNotNull()
    ).select(e["message_from"].alias("sender"), e["message_to"].alias("recipient"))


def contact_pairs(events: DataFrame) -> DataFrame:
    """``user_left, user_right``: every pair that exchanged a message, in both
    directions, once each.  One scan emits each message's pair and its
    reverse; ``distinct`` then combines map-side."""
    rows = contact_rows(events)
    both = F.inline(
        F.array(
            F.struct(F.col("sender").alias("user_left"), F.col("recipient").alias("user_right")),
            F.struct(F.col("recipient").alias("user_left"), F.col("sender").alias("user_right")),
        )
    )
    return rows.select(both).distinct()


def mirror_pairs(pairs: DataFrame, *payload: str) -> DataFrame:
    """Each pair ``(a, b)`` with ``a < b`` as ``(a, b)`` and ``(b, a)``,
    carrying the symmetric ``payload`` columns."""
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("user_left"), F.col("user_right"), *payload),
                F.struct(F.col("user_right").alias("user_left"), F.col("user_left").alias("user_right"), *payload),
            )
        )
    )


def co_subscribers(edges: DataFrame) -> DataFrame:
    """``user_left, user_right, shared_channels`` for every ordered pair of
    different users with a common channel.  The output is quadratic in the
    size of each channel by definition; only subscriptions are shuffled for
    it, never pairs.
    """
    subs = materialize(edges.select(F.col("subscriber").alias("id"), F.col("channel").alias("item")), "subscriptions")
    return mirror_pairs(common_items(subs).withColumnRenamed("common", "shared_channels"), "shared_channels")


def never_contacted_co_subscribers(events: DataFrame) -> DataFrame:
    """Ordered co-subscriber pairs who never messaged each other, both
    directions.  Contacts are left out where the pairs are found."""
    edges = subscription_edges(events)
    subs = materialize(edges.select(F.col("subscriber").alias("id"), F.col("channel").alias("item")), "subscriptions")
    return mirror_pairs(common_items(subs, apart=contact_pairs(events)))


def never_contacted(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs that never messaged each other in either direction.  Contacts
    are stored in both directions, so one anti join covers both."""
    return pairs.join(contacts, ["user_left", "user_right"], "left_anti")


def channels_by_subscriber(edges: DataFrame) -> DataFrame:
    """``user_id, channels``: each subscriber's channels with their subscription rows, as a map."""
    entries = F.collect_list(F.struct("channel", "subscriptions"))
    return edges.groupBy(F.col("subscriber").alias("user_id")).agg(F.map_from_entries(entries).alias("channels"))


def shared_channels(pairs: DataFrame) -> DataFrame:
    """Replace each pair's ``channels_left`` and ``channels_right`` by what they share.

    Adds ``shared_channels`` (distinct channels both subscribe to) and
    ``multiplicity`` (sum over those channels of the product of both users'
    subscription row counts).  Pairs without a shared channel are dropped,
    before anything is shuffled.
    """
    left, right = F.col("channels_left"), F.col("channels_right")
    found = pairs.where(F.arrays_overlap(F.map_keys(left), F.map_keys(right)))
    both = F.array_intersect(F.map_keys(left), F.map_keys(right))
    times = F.aggregate(both, F.lit(0).cast("bigint"), lambda n, c: n + left[c] * right[c])
    counts = {"shared_channels": F.size(both).cast("bigint"), "multiplicity": times}
    return found.withColumns(counts).drop("channels_left", "channels_right")


def _ranked_channels(user: np.ndarray, channel: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """``user, channel, contacts, rank`` of rows for each channel of each contact, and for each ``own`` channel."""
    users, user = np.unique(user, return_inverse=True)
    channels, channel = np.unique(channel, return_inverse=True)
    pair = user * len(channels) + channel
    mine = pair[own]
    pair, n = np.unique(pair[~own], return_counts=True)
    new = np.isin(pair, mine, invert=True)
    pair, n = pair[new], n[new]
    order = np.lexsort((-n, pair // len(channels)))  # stable: the lower channel stays first
    pair, n = pair[order], n[order]
    user = pair // len(channels)
    return users[user], channels[pair % len(channels)], n, np.arange(1, len(user) + 1) - np.searchsorted(user, user)


def _channels_of_busy(contacts: DataFrame, subs: DataFrame) -> DataFrame:
    """Recommendations for users with very many contacts, no user's whole in one task.

    ``grid_join`` spreads the contacts' channels, and ranks are numbered by
    chunks of a user's channels.
    """
    theirs = grid_join(contacts, subs.withColumnRenamed("subscriber", "user_right"), ["user_right"], ["user_left"], ["channel"])
    counted = theirs.groupBy(F.col("user_left").alias("user_id"), "channel").agg(F.count(F.lit(1)).alias("contacts"))
    new = counted.join(subs.withColumnRenamed("subscriber", "user_id"), ["user_id", "channel"], "left_anti")
    new = materialize(new.withColumn("fewest", -F.col("contacts")), "new_channels")
    chunks = [F.col("fewest"), F.shiftright("channel", CHUNK_ID_BITS)]
    ranked = with_position(new, ["user_id"], ["fewest", "channel"], chunks, "rank")
    return ranked.select("user_id", "channel", "contacts", F.col("rank").cast("int").alias("rank"))


def channel_recommendations(events: DataFrame, busy: int = BUSY) -> DataFrame:
    """Channels that a user's contacts subscribe to and the user does not.

    Columns: ``user_id, channel, contacts, rank``: how many different contacts
    subscribe, and the channel's place among the user's, from 1 without gaps,
    most contacts first and the lower channel id on ties.  Users without any
    subscription get rows too.

    Every contact's channels travel once, as a list, to a task that counts and
    ranks them for some users.  Users with more than ``busy`` contacts are
    spread over many tasks instead.
    """
    subs = materialize(subscription_edges(events).select("subscriber", "channel"), "subscriptions")
    contacts = materialize(contact_pairs(events).where(F.col("user_left") != F.col("user_right")), "contacts")
    lists = subs.groupBy(F.col("subscriber").alias("user_right")).agg(F.sort_array(F.collect_list("channel")).alias("channels"))
    lists = materialize(lists, "channel_lists")
    degrees = materialize(contacts.groupBy("user_left").agg(F.count(F.lit(1)).alias("n")), "contact_counts")
    channels = lists.join(degrees.withColumnRenamed("user_left", "user_right"), "user_right").agg(F.sum(F.col("n") * F.size("channels"))).first()[0]
    many = materialize(degrees.where(F.col("n") > busy).select("user_left"), "busy_users")
    blocks = 1 + (channels or 0) // CHANNELS_PER_TASK
    theirs = contacts.join(F.broadcast(many), "user_left", "left_anti").join(lists, "user_right")
    theirs = theirs.select(F.col("user_left").alias("user_id"), "channels", F.lit(False).alias("own"))
    dealt = theirs.unionByName(lists.select(F.col("user_right").alias("user_id"), "channels", F.lit(True).alias("own")))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int")).repartition(blocks, "block")

    def rank(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        sizes = pc.list_value_length(rows["channels"]).to_numpy()
        user, own = (np.repeat(rows[c].to_numpy(), sizes) for c in ("user_id", "own"))
        found = _ranked_channels(user, pc.list_flatten(rows["channels"]).to_numpy(), own)
        columns = [pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.int64(), pa.int32()), strict=True)]
        yield from pa.Table.from_arrays(columns, ["user_id", "channel", "contacts", "rank"]).to_batches(max_chunksize=ROWS_AT_ONCE)

    ranked = dealt.groupBy("block").applyInArrow(rank, "user_id bigint, channel bigint, contacts bigint, rank int")
    return ranked if many.isEmpty() else ranked.unionByName(_channels_of_busy(contacts.join(F.broadcast(many), "user_left", "left_semi"), subs))


def contact_recommendations(events: DataFrame, top: int = 10) -> DataFrame:
    """The people a user never wrote with who share most contacts with them.

    Columns: ``user_left, user_right, mutual_contacts, rank``: at most ``top``
    rows per ``user_left``, most common contacts first and the lower
    ``user_right`` on ties.

    A busy account introduces all its contacts to each other, quadratic in
    their number.  These pairs are counted between blocks of users and never
    shuffled: only each user's best of every block are.
    """
    contacts = materialize(contact_pairs(events).where(F.col("user_left") != F.col("user_right")), "contacts")
    strangers = common_items(contacts.toDF("id", "item"), apart=contacts, top=top).withColumnRenamed("common", "mutual_contacts")
    best_first = Window.partitionBy("user_left").orderBy(F.desc("mutual_contacts"), "user_right")
    ranked = strangers.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("user_left", "user_right", "mutual_contacts", "rank")


def contact_degree(events: DataFrame) -> DataFrame:
    """``user_id, contacts, sent, received``.  Messages to oneself link no
    one.  Both directions come from one scan; ``countDistinct`` is planned as
    a two-level aggregation, so a frequent recipient's contacts are
    de-duplicated map-side first."""
    rows = contact_rows(events).where(F.col("sender") != F.col("recipient"))
    both = F.inline(
        F.array(
            F.struct(F.col("sender").alias("user_id"), F.col("recipient").alias("other"), F.lit(1).alias("s"), F.lit(0).alias("r")),
            F.struct(F.col("recipient").alias("user_id"), F.col("sender").alias("other"), F.lit(0).alias("s"), F.lit(1).alias("r")),
        )
    )
    return rows.select(both).groupBy("user_id").agg(
        F.countDistinct("other").alias("contacts"),
        F.sum("s").cast("bigint").alias("sent"),
        F.sum("r").cast("bigint").alias("received"),
    )

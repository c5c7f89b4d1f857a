"""Fingerprints and their groups against plain Python, on made-up rows."""

import random
import re

import xxhash
from made_up import prose

from geomarts.llm import simhash


def _fingerprint(text, size=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_match_counting_bits():
    texts = [None, "", " \t", "One", "one two", "a b c", "a b c d", "a a a a a a", prose(1, 500), "É é  x\n y"]
    assert [simhash.fingerprint((t or "").encode()) for t in texts] == [_fingerprint(t) for t in texts]


def _groups(prints):
    left, group = set(prints), {}
    while left:
        todo = [left.pop()]
        members = set(todo)
        while todo:
            near = {y for y in left if bin(todo[-1] ^ y).count("1") <= 3}
            todo.pop()
            left -= near
            members |= near
            todo += near
        group |= dict.fromkeys(members, frozenset(members))
    return group


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    rnd = random.Random(2)
    prints = [0, 0, 0, 1, 0b111, 1 << 63, 0b1111 << 30]
    for _ in range(40):  # chains of one to five differing bits at every place
        prints.append(rnd.getrandbits(64))
        for _ in range(rnd.randrange(12)):
            prints.append(prints[-1] ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))))
    centre = rnd.getrandbits(64)
    prints += [centre ^ sum(1 << b for b in rnd.sample(range(64), 4)) for _ in range(300)]  # a crowd, partly connected
    rows = [(i or None, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(rows, "id long, fp long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: frame)
    got = simhash.simhash_groups(frame).collect()
    of = _groups(prints)
    least = {p: min(i for i, q in enumerate(prints) if i and q in of[p]) for p in set(prints)}
    assert sorted((r.id or 0, r.component_id) for r in got) == [(i, least[p]) for i, p in enumerate(prints)]


def test_exploded_variants_are_not_broadcast(spark):
    groups = spark.createDataFrame([(0, 0), (0b111, 1)], "fp long, component long")
    mixed = spark.createDataFrame([(0, 1 << 30), (0, 0)], "turn int, v long")
    found = simhash._senders(mixed, groups)
    assert {(r.turn, r.v, r.fp) for r in found.collect()} == {(0, 0, 0), (0, 0, 0b111), (0, 1 << 30, 0), (0, 1 << 30, 0b111)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_documents_with_odd_rows(spark):
    text = prose(5, 200)
    rows = [(1, text, 0), (2, text.upper(), 0), (3, None, 0), (4, "", 0), (5, prose(6, 200), 0), (5, "", 0), (None, text, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    got = sorted(((r.id or 0, r.component_id) for r in simhash.simhash_groups(docs).collect()))
    assert got == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (5, 5)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0

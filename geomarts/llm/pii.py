"""Personal data in documents: fixed patterns, and more spans by weak supervision.

Four patterns (email, IP address, payment card, phone number) always count.
People also write numbers and addresses in looser ways.  Such candidates are
judged by labelers, each right only sometimes and silent otherwise:

* shape: is it grouped as numbers of this kind usually are;
* gazetteer: do words such as "call" or "invoice" stand just before it;
* context: is there certain personal data nearby, or rather money and measures.

No span is labelled by hand.  Expectation-maximisation estimates from how often
the labelers agree how reliable each is, and with that how likely each
pattern of votes means personal data.  A logistic classifier trained on these
likelihoods, over votes and the span's form, takes the final decision.

Votes and forms have a few thousand combinations, so only their counts reach
the driver; the texts are read once.

Defined results: offsets count characters, ends are exclusive; a null text
counts as empty; repeated rows are rows of their own; an empty table, or one
without candidates, adds no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.plans.workspace import materialize

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SEPARATORS = str.maketrans("", "", " ().-/")

#: Loosely written numbers and addresses.
_LOOSE_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![\w-])")
_LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,64}){1,4}", re.IGNORECASE)

#: Words before a span that speak for or against personal data.
_FOR = frozenset("call phone tel telephone mobile cell fax contact whatsapp sms email mail reach write telefon appelez llame".split())
_AGAINST = frozenset("invoice order isbn issn id no version page date year item article ticket part serial total".split())
_MEASURE = re.compile(r"[$€£%]|\b(?:kg|km|usd|eur|mm|cm)\b", re.IGNORECASE)
_GROUPED = re.compile(r"\(?[0-9]{2,4}\)?[ ./-]+[0-9]{3,4}[ ./-]+[0-9]{2,4}(?:[ ./-]+[0-9]{2,4})?")

#: Characters around a span in which labelers look.
NEAR = 40
FORMS = 128


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches of local part, ``@`` and dotted domain, in linear time."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            out.append((start, free))
        at = text.find("@", max(free, at + 1))
    return out


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the four patterns, by kind and place."""
    out = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    out += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() < 40 and 16 <= len(digits := m[0].translate(_SEPARATORS)) <= 19 and luhn(digits):
            out.append((2, m.start(), m.end()))
    if "+" in text:
        out += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(m[0][1:].translate(_SEPARATORS)) <= 15]
    return out


class Places:
    """Tells in logarithmic time whether any of some spans reaches into a range."""

    def __init__(self, spans: Sequence[tuple[int, int, int]]):
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))  # the furthest end so far

    def touch(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def votes(text: str, kind: int, start: int, end: int, base: Places) -> tuple[int, int, int]:
    """Each labeler's vote: 0 against, 1 silent, 2 for."""
    span = text[start:end]
    shape = 2 if kind == 0 or _GROUPED.fullmatch(span) else 0 if span.isdigit() else 1
    before = set(re.findall(r"\w+", text[max(0, start - NEAR) : start].lower())[-4:])
    words = 2 if before & _FOR else 0 if before & _AGAINST else 1
    near = base.touch(start - 2 * NEAR, end + 2 * NEAR)
    around = text[max(0, start - 4) : start] + " " + text[end : end + 4]
    return shape, words, 0 if _MEASURE.search(around) else 2 if near else 1


def candidates(text: str, base: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``(kind, start, end, code)`` of loose spans outside the base ones; the code holds votes and form."""
    found = [(3, m.start(), m.end()) for m in _LOOSE_NUMBER.finditer(text)]
    found += [(0, m.start(), m.end()) for m in _LOOSE_EMAIL.finditer(text)] if "at)" in text.lower() or "at]" in text.lower() else []
    out, places = [], Places(base)
    for kind, start, end in found:
        if places.touch(start, end):
            continue
        span = text[start:end]
        digits = min(sum(c.isdigit() for c in span), 15)
        form = (kind == 0) + 2 * digits + 32 * (" " in span) + 64 * ("-" in span or "." in span)
        a, b, c = votes(text, kind, start, end, places)
        out.append((kind, start, end, (9 * a + 3 * b + c) * FORMS + form))
    return out


def vote_chances(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each of the 27 vote patterns means personal data, by expectation-maximisation.

    ``counts`` has the number of spans by pattern.  Labelers are taken as
    independent given the truth; a vote for is at first believed a little.
    """
    patterns = np.array(np.unravel_index(np.arange(27), (3, 3, 3)))
    chance = 1 / (1 + np.exp(-(patterns - 1.0).sum(axis=0)))
    for _ in range(rounds):
        likely = np.zeros((2, 27))
        for truth, weight in enumerate(((1 - chance) * counts, chance * counts)):
            likely[truth] = np.log(weight.sum() + 1)
            for votes_of in patterns:
                by_vote = np.bincount(votes_of, weight, 3) + 1
                likely[truth] += np.log(by_vote / by_vote.sum())[votes_of]
        chance = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return chance


def accepted_codes(counts: dict[int, int], steps: int = 300) -> list[int]:
    """The codes that the span classifier takes as personal data.

    Logistic regression on votes and form, weighted by ``counts`` (spans by
    code), towards the chances of their vote patterns.
    """
    if not counts:
        return []
    codes, n = np.array(sorted(counts)), np.array([counts[c] for c in sorted(counts)], float)
    pattern, form = codes // FORMS, codes % FORMS
    target = vote_chances(np.bincount(pattern, n, 27))[pattern]
    a, b, c = np.unravel_index(pattern, (3, 3, 3))
    x = np.zeros((len(codes), 10 + FORMS))
    for column in (a, 3 + b, 6 + c, 9 + form):
        x[np.arange(len(codes)), column] = 1
    x[:, -1] = 1
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w += 2 * (x.T @ (n / n.sum() * (target - 1 / (1 + np.exp(-x @ w))))) - 1e-4 * w
    return codes[x @ w >= 0].tolist()


_SPANS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("kind", "start", "end", "code")]))


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, ``base`` and ``spans``.

    Both are arrays of ``kind`` (place in ``KINDS``)``, start, end``, by kind and
    place; ``spans`` has the base ones and those that the classifier adds.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("kind", "start", "end", "code")]))
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py()
                base = base_spans(text)
                spans = [(*s, -1) for s in base] + candidates(text, base)
                found.append([dict(zip(("kind", "start", "end", "code"), s, strict=True)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, kind)], ["row", "found"])

    found = materialize(rows.mapInArrow(find, T.StructType([rows.schema["row"], T.StructField("found", _SPANS)])), "personal_data")
    codes = found.select(F.explode("found.code").alias("code")).where("code >= 0").groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    accepted = accepted_codes({r["code"]: r["n"] for r in codes.collect()})
    taken = F.array(*[F.lit(c) for c in accepted]).cast("array<bigint>")

    def plain(s):
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    base = F.transform(F.filter("found", lambda s: s["code"] < 0), plain)
    spans = F.transform(F.filter("found", lambda s: (s["code"] < 0) | F.array_contains(taken, s["code"])), plain)
    return found.select("row.*", base.alias("base"), F.array_sort(spans).alias("spans"))

"""Values of words, computed in batches and remembered.

Tokenizers treat a word alike wherever it stands, and most words of a text
have been seen before; so a word's tokens are worked out once per worker and
looked up after that.  The memory is emptied when it reaches its limit.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from sys import getsizeof
from typing import Any

#: Bytes of words and values kept at a time.
LIMIT = 140_000_000

#: Bytes that a dictionary needs for an entry, about.
ENTRY = 100

#: Characters of text worked on at a time.
CHUNK_CHARS = 1_000_000


@functools.lru_cache(maxsize=1)
def kept(build: Callable[..., Any], *args: Any) -> Any:
    """``build(*args)``, kept by the worker until it needs another one.

    Spark gives a worker to one job after the other, so memories of each job
    would add up.
    """
    return build(*args)


class WordValues:
    """``compute`` takes a list of distinct words and returns their values."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], limit: int = LIMIT):
        self.compute, self.limit = compute, limit
        self.known: dict[str, Any] = {}
        self.held = 0

    def of(self, texts: Sequence[list[str]]) -> list[list[Any]]:
        """The values of every text's words, in order."""
        words = set().union(*texts)
        new = words.difference(self.known)
        if self.held > self.limit:
            self.known.clear()
            self.held = 0
            new = words
        new = list(new)
        values = list(self.compute(new))
        self.held += sum(map(getsizeof, new)) + sum(map(getsizeof, values)) + ENTRY * len(new)
        self.known.update(zip(new, values, strict=True))
        return [list(map(self.known.__getitem__, text)) for text in texts]


def chunks(texts: Iterable[str], size: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """``texts`` in lists of about ``size`` characters."""
    chunk, n = [], 0
    for text in texts:
        chunk.append(text)
        n += len(text)
        if n >= size:
            yield chunk
            chunk, n = [], 0
    if chunk:
        yield chunk

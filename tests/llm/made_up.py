"""Made-up texts for tests."""

import random


def prose(seed: int, words: int) -> str:
    """Made-up words in random order."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(2, 8))) for _ in range(words))

"""Made-up documents with the odd rows that every text job must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, label string, n_bytes int, key string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, one-word, very long, repeated and equal texts; null and repeated ids."""
    long = prose(1, 30_000)
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "Word"), (6, long), (7, long + " end"),
             (8, "a b c d e f"), (8, "a b c d e f"), (8, "another text under a used id"),
             (9, "a b c d e f"), (None, "no id"), (None, None), (10, "x" * 50_000),
             (11, "é ö   \x1c ß  \n  <|endoftext|> don't STOṔ   1234 !!")]
    return [(i, t, "extra", 7, None) for i, t in texts]

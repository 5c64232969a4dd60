"""Small made-up corpora for the tests of this folder, and a table of odd rows."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, n_words int, row string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words, ten a line."""
    pick = random.Random(seed)
    made = [f"w{pick.randrange(vocabulary)}" for _ in range(words)]
    return "\n".join(" ".join(made[at:at + 10]) for at in range(0, words, 10))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, equal rows, a very long text, and columns named like the library's own."""
    long = prose(99, 60_000)
    return [(1, None, 1, "a"), (2, "", 2, None), (3, " \t\n\r ", None, "b"), (4, "one Word", 4, "c"), (4, "one Word", 4, "c"),
            (5, "Éa\x00 ß\x0b漢字 😀", 5, "d"), (6, long, 6, "e"), (7, long, 7, "f"), (8, "same " * 300, 8, "g"), (None, "no id", 9, "h")]

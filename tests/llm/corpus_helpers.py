"""Small corpora built for the tests; all texts are made up."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   ", "a", "one two three", "\n\t ", "é ß 日本", "same text here today again", "same text here today again"]


def made_up_words(seed: int, count: int) -> list[str]:
    """Pronounceable nonsense, so that no text can be mistaken for a real document."""
    pick = random.Random(seed)
    return ["".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 3)))
            for _ in range(count)]


def documents(spark, texts, **columns):
    """A table of ``doc_id``, ``text`` and constant extra columns."""
    rows = [(i, t, *columns.values()) for i, t in enumerate(texts)]
    types = "".join(f", `{name}` string" for name in columns)
    return spark.createDataFrame(rows, "doc_id long, text string" + types)

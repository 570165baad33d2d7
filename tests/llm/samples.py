"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def words(seed: int, count: int) -> str:
    """Invented words; equal seeds give equal texts."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abdeiklmnorstu", k=chosen.randint(2, 9))) for _ in range(count))


def odd_documents(spark):
    """Missing values, empty and very long texts, repeated rows and an extra column named like a result."""
    rows = [
        (1, words(1, 120), "en", "web", 1, "x"),
        (2, words(1, 120), "en", "web", 1, None),
        (2, words(1, 120), "en", "web", 1, None),
        (3, None, None, None, None, None),
        (4, "", "en", None, 0, "x"),
        (5, " \n\t ", "en", "web", 3, "x"),
        (6, "x" * 40_000, None, "books", None, "x"),
        (7, words(7, 30_000), "en", "books", None, "x"),
        (8, "don't <|endoftext|> stop\n\n42 \U0001F600 é", "en", "web", None, "x"),
        (None, words(9, 60), None, "web", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)

"""Small tables with unusual rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, score string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, blanks, a very long text, copies, ties, a repeated row; extra columns named like results."""
    rng = random.Random(3)
    long_text = sentence(rng, 30_000)
    plain = sentence(rng, 120)
    texts = [None, "", " \n\t ", "one", "Ünï 漢字 😀 words", long_text, plain, plain, plain.replace(" ", "\n", 3)]
    texts += [sentence(rng, 60) for _ in range(20)]
    rows = [(i, t, [None, "en"][i % 2], ["a", "b", None][i % 3], None, "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[6]]

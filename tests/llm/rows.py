"""Small document tables and plain-Python versions of the rules; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, score string, document long, ROW string"


def words(rng: random.Random, n: int, kinds: int = 400) -> str:
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def odd_documents(seed: int = 5) -> list[tuple]:
    """Shared passages, exact and near copies, periodic text, nulls, blanks, one long text, and repeated rows."""
    rng = random.Random(seed)
    passage, base = words(rng, 60), words(rng, 120)
    near = base.split()
    near[100] = "changed"
    texts = [
        None, "", " \t\n ", "One", "é É ñ", passage, f"{words(rng, 30)} {passage} {words(rng, 9)}",
        f"{words(rng, 5)}  {passage}\n{words(rng, 40)}", base, base, " ".join(near), "ab " * 150, "x" * 450,
        f"{words(rng, 3000)} {passage}", "日本語 " * 50, *(words(rng, rng.randrange(1, 90)) for _ in range(12)),
    ]
    rows = [(i * 3, t, "en" if i % 2 else None, "clash", i, None) for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, passage, None, None, None, None)]


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)

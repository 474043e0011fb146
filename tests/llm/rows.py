"""Small document tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, score double, fingerprint string"


def documents(spark, texts, ids=None, parts=3):
    """One row per text, with extra columns whose names clash with those of results."""
    ids = ids or range(len(texts))
    rows = [(i, t, "en", f"s{k % 2}", 0.5, "x") for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def prose(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    """``n`` invented words."""
    draw = random.Random(seed)
    return ["".join("abcdefghijklmnopqrstuvwxyz"[(draw_word * 7 + k * k * 11 + draw_word // 26 ** k) % 26] for k in range(3 + draw_word % 4))
            for draw_word in (draw.randrange(vocabulary) for _ in range(n))]


ODD_TEXTS = [None, "", " \t\n ", "one", "One ONEÉ Éone", "a b c\x1cd", "\U0001f600 smile \U0001f600", "|| ## **", "same " * 50]

"""Removed passages against a count of every window."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from fairway.llm import repeated_text
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def slow_removal(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        hit = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        yield len(w), len(hit), " ".join(x for i, x in enumerate(w) if i not in hit)


@pytest.mark.parametrize("large", [0, 40, 200_000])
@pytest.mark.parametrize("window", [35, 5])
def test_removal_equals_counting(spark, monkeypatch, large, window):
    monkeypatch.setattr(repeated_text, "_GROUP_WINDOWS", large)
    a, b = prose(1, 90), prose(2, 70)
    cut = lambda n: " ".join(prose(n, n) + a[10:10 + n] + prose(n + 100, 7))
    texts = [*ODD_TEXTS, *map(cut, (34, 35, 36, 70)), " ".join(a), "\n".join(b), " ".join(b), "the " * 100, "x y " * 40 + "z", " ".join(b[:50] + a[:50] + b[:50]),
             " ".join(prose(9, 200)), " ".join([*b[:30], "É", *b[31:]])]
    rows = repeated_text.remove_repeats(documents(spark, texts), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == dict(enumerate(slow_removal(texts, window)))


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(prose(1, 40))
    rows = repeated_text.remove_repeats(documents(spark, [text, text, None, "a"], [None, None, None, 1])).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(0, 0), (1, 0), (40, 40), (40, 40)]
    assert repeated_text.remove_repeats(documents(spark, [text], [None])).first().n_removed == 0
    assert repeated_text.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0

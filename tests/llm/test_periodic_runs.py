"""Runs of repeated words against a search of all periods and places."""

from __future__ import annotations

import random

import pytest

from fairway.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def slow_runs(words, shortest=6, repetitions=4):
    found = {}
    for period in range(1, len(words) // repetitions + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, repetitions * period):
                found.setdefault((start, end), period)  # the smallest comes first
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("shortest,repetitions", [(6, 4), (1, 2), (9, 3)])
def test_runs_equal_slow_search(shortest, repetitions):
    draw = random.Random(5)
    for size in range(300):
        words = []
        while len(words) < size % 60:
            block = [b"%d" % draw.randrange(1 + size % 4) for _ in range(draw.randint(1, 6))]
            words += block * draw.choice([1, 1, 2, 4, 5, 9])
        assert periodic_runs(words, shortest, repetitions) == slow_runs(words, shortest, repetitions)


def test_long_texts():
    plain = [w.encode() for w in prose(3, 50_000, vocabulary=200)]
    assert periodic_runs(plain + [b"a", b"b"] * 30_000 + plain) == [(50_000, 60_000, 2)]
    assert periodic_runs([b"x"] * 200_000) == [(0, 200_000, 1)]


def test_documents(spark):
    texts = [*ODD_TEXTS, "start " + "go on and " * 7 + "end", "so so so so so so it is it is it is it is", "x y z " * 3]
    rows = {r.doc_id: r for r in find_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = slow_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_runs == len(runs)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert rows[i].text == " ".join(w.decode() for k, w in enumerate(words) if k not in dropped)
    assert rows[len(texts) - 3].text == "start go on and end"
    assert tuple(rows[len(texts) - 2].strongest) == (0, 6, 1)


def test_digests_of_repeated_rows_and_none(spark):
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = run_digests(documents(spark, ["a a a a a a", "a a a a a a", None], [3, 3, None])).collect()
    assert len(rows) == 3 and sum(r == rows[0] for r in rows) in (1, 2)
    empty = next(r for r in rows if r.doc_id is None)
    assert (empty.start, empty.length, empty.period, empty.exponent_milli) == (None,) * 4
    assert empty.runs_sha256 == empty.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert all(r.exponent_milli == 6000 for r in rows if r.doc_id == 3)

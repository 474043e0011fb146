"""Quality measurements against plain loops, and policies over the stored masks."""

from __future__ import annotations

import re

from fairway.llm import rule_ledger
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose

WORD = r"[^\x20\x09-\x0D]+"


def slow_measure(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measurements_equal_loops(spark):
    a, b = prose(1, 40), prose(2, 30)
    texts = [*ODD_TEXTS, " ".join(a + b + a[5:20] + b[:9]), "\n".join(["x y", "x y", "", " ", "x y ", "x y"]),
             " ".join(a[:8] * 2), " ".join(a[:8]), " ".join(a[:7] + a[:7] + a[:3]), "<b>#*$%&|</b>", "ab " * 23]
    rows = rule_ledger.measure(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: slow_measure(t) for i, t in enumerate(texts)}


def test_policies_and_ablation(spark):
    texts = [" ".join(prose(3, 60)), "short text", "### " * 40, " ".join(prose(4, 50)).upper(), None]
    book = rule_ledger.ledger(documents(spark, texts)).cache()
    kept = {r.doc_id: (r.base, r.v1) for r in book.select("doc_id", rule_ledger.passes("base").alias("base"), rule_ledger.passes("v1").alias("v1")).collect()}
    assert kept == {0: (True, True), 1: (False, False), 2: (False, False), 3: (True, False), 4: (False, False)}
    lost = {r.rule: (r.n_failed, r.n_only) for r in rule_ledger.ablation(book, "v1").collect()}
    assert lost["mostly_capitals"] == (1, 1) and lost["too_few_words"] == (2, 2) and lost["repeated_windows"] == (1, 0)


def test_empty_table(spark):
    assert rule_ledger.ledger(spark.createDataFrame([], SCHEMA)).count() == 0

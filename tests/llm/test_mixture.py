"""Source targets against repeated resharing, and the mix against its promises."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from fairway.llm import mixture
from tests.llm.rows import SCHEMA, prose


def slow_targets(sizes, weights=(5, 2, 1), amount=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), amount * sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = most * sizes[s]
        free, left = free - full, left - sum(target[s] for s in full)


def table(spark):
    rows = [(i, " ".join(prose(i, 5 + i * 37 % 400)), "en", [None, "a", "b", "É", "hot", "hot", "hot", "tiny" if i < 9 else "c"][i % 8], 0.0, "x") for i in range(160)]
    rows += [(500, None, "en", "void", 0.0, "x"), (501, " \n", "en", "a", 0.0, "x"), (None, "x y z", "en", "a", 0.0, "x"), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), rows


@pytest.mark.parametrize("block", [7, 100, 4096])
def test_mix_meets_targets(spark, block):
    docs, rows = table(spark)
    mix = mixture.mixture(docs, block_words=block).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    expected = slow_targets(sizes)
    taken, each, slots = Counter(), Counter(), defaultdict(Counter)
    for r in mix:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
        each[r.source, r.row, r.doc_id, r.size] += r.n_words or 0
        taken[r.source] += r.n_words or 0
        if r.slot is not None:
            slots[r.source][r.slot] += r.n_words
    assert all(taken[s] == int(expected[s]) for s in sizes)
    assert Counter((k[0], k[2], k[3]) for k in each) == Counter((r[3], r[0], len((r[1] or "").split())) for r in rows if r[1] and r[1].strip()) + Counter(
        (r[3], r[0], 0) for r in rows if not (r[1] or "").strip())
    assert all(n <= 2 * k[3] for k, n in each.items())
    for source, of in slots.items():  # equal blocks: only the last may be shorter
        assert len({n for _, n in sorted(of.items())[:-1]}) <= 1, source
    again = mixture.mixture(docs.repartition(2), block_words=block).collect()
    assert Counter(again) == Counter(mix)


def test_schedule_spreads_sources_evenly(spark):
    shares = spark.createDataFrame([(0, 600.0), (1, 300.0), (2, 100.0), (3, 1e-6), (4, 0.0)], "source_no int, target double")
    rows = sorted(mixture.schedule(spark, shares, 50_000).collect())
    assert len(rows) == 50_001 and rows[-1].source_no == 3
    seen = Counter()
    for i, r in enumerate(rows[:-1], 1):
        assert r.turn == seen[r.source_no]
        seen[r.source_no] += 1
        assert all(abs(seen[s] - w * i) < 8 for s, w in enumerate((0.6, 0.3, 0.1)))


def test_texts_of_the_pieces(spark):
    docs, rows = table(spark)
    mix = mixture.mixture(docs, block_words=100)
    found = mixture.mixed_texts(docs, mix).collect()
    assert len(found) == mix.where("slot IS NOT NULL").count()
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text.split() == texts[r.doc_id].split()[r.first_word:r.first_word + r.n_words] for r in found)


def test_empty_tables(spark):
    assert mixture.mixture(spark.createDataFrame([], SCHEMA)).count() == 0
    only_null = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    assert [(r.doc_id, r.slot, r.target) for r in mixture.mixture(only_null).collect()] == [(1, None, 0.0)]

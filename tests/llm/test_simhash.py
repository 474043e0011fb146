"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from fairway.llm import simhash
from fairway.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits):
    """Smallest position reachable for each fingerprint."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_documents_equal_brute_force(spark):
    base = prose(1, 300)
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper(), " ".join(base[:150] + ["zz"] + base[150:]), " ".join(base[1:])]
    texts += [" ".join(prose(s, 5 + s)) for s in range(60)] + ["same " * 50]
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert got == {i: (p, r) for i, (p, r) in enumerate(zip(prints, slow_groups(prints, 2)))}


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("crowded", [2, 128])
def test_links_connect_every_close_pair(spark, monkeypatch, bits, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(bits)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for _ in range(12):  # walks away from each start, one to three bits a step
            for _ in range(draw.randint(1, 3)):
                p ^= 1 << draw.randrange(64)
            prints.add(p)
    prints = sorted(prints, key=lambda p: p - (p >> 63 << 64))
    signed = [p - (p >> 63 << 64) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(4)
    root = {r.node: r.root for r in connected_components(simhash.close_links(table, bits), "a", "b").collect()}
    assert [root.get(p, p) for p in signed] == [signed[r] for r in slow_groups(prints, bits)]


def test_empty_table_and_rows_without_id(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = simhash.near_duplicates(documents(spark, ["a b c", "a b c", "a b c", "x y z w"], [None, 7, 7, None])).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {(r.root) for r in connected_components(chain, "a", "b").collect()} == {0}
    assert connected_components(chain.where("a < 0"), "a", "b").count() == 0

"""Near-duplicate documents by SimHash fingerprints, found around anchor points.

A fingerprint is cut into two halves.  Of two fingerprints that differ in at
most two bits, one half differs in at most one.  The anchors of a half are the
words of a covering code: the perfect Hamming code over 31 bits, with the last
bit free, so that every half lies within one bit (the covering radius) of an
anchor.  A fingerprint is copied to every anchor within that radius plus one,
at most 17 of 2**27 anchors a half; a close pair then meets at an anchor, where
all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm.common import small_side, stage
from fairway.llm.components import connected_components

#: Above this many fingerprints at an anchor, 65 midpoints each are fewer than the pairs.
CROWDED = 128
_CODE_BITS = 31
#: For each syndrome, the pairs of bit positions whose flips lead to a code word two bits away.
_PAIRS = np.array([[(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if i < i ^ s] for s in range(1, 32)],
                  dtype=np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 without words.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    seeds = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(width))))),
                        np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(seeds), 1 << 16):
        part = seeds[at:at + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(seeds)))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Return ``doc_id, fingerprint`` (the 64 bits as a long) for every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of(F.col("text")).alias("fingerprint"))


def _anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: every anchor within two bits of each 32-bit half."""
    syndrome = np.zeros(len(half), np.int64)
    for i in range(1, _CODE_BITS + 1):
        syndrome ^= np.where(half >> np.uint64(i - 1) & np.uint64(1), i, 0)
    rows, off = np.arange(len(half)), np.flatnonzero(syndrome)
    home = half.copy()
    home[off] ^= np.uint64(1) << (syndrome[off] - 1).astype(np.uint64)
    near = (half[off, None] ^ _PAIRS[syndrome[off] - 1]).ravel()
    return (np.concatenate([rows, rows, np.repeat(off, _PAIRS.shape[1])]),
            np.concatenate([home, home ^ np.uint64(1 << _CODE_BITS), near]))


def _copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bits = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for side, half in enumerate((bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32))):
            rows, anchor = _anchors(half)
            yield pd.DataFrame({"anchor": (anchor | np.uint64(side << 32)).view(np.int64), "fingerprint": bits[rows].view(np.int64)})


def _compared(max_bits: int):
    """Links among the fingerprints of each anchor; the rows come sorted by anchor."""
    def links(anchor: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        found, step, left = [], 1, np.arange(len(anchor))
        while len(left := left[left + step < len(anchor)]) and len(left := left[anchor[left] == anchor[left + step]]):
            close = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
            found.append((prints[close], prints[close + step]))
            step += 1
        a, b = (np.concatenate([f[i] for f in found] or [prints[:0]]) for i in (0, 1))
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = ends[:len(a)], ends[len(a):]
        root = np.arange(len(nodes))
        while True:  # pass the lowest label on until nothing changes: one row a node is left, not one a pair
            low, old = np.minimum(root[a], root[b]), root.copy()
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
            if (root == old).all():
                break
        told = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[told].view(np.int64), "b": nodes[root[told]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            anchor, prints = batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            yield links(anchor[:cut], prints[:cut])
            rest = batch.iloc[cut:]
        if rest is not None:
            yield links(rest["anchor"].to_numpy(), rest["fingerprint"].to_numpy(np.int64).view(np.uint64))

    return run


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint; ``max_bits`` is 1 or 2.
    Not every close pair gets a row, but close fingerprints are always connected
    through rows whose ends are truly close or connected by close ones.  A
    crowded anchor is not compared pair by pair: its fingerprints go to the 65
    points within one bit of each.  Two that differ in at most two bits share
    such a point, and at most 65 fingerprints lie around a point.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    copies = prints.select("fingerprint").mapInPandas(_copies, "anchor long, fingerprint long")
    crowded = stage(copies.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"), "crowded")
    crowded = small_side(crowded)
    pairs = (copies.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_compared(max_bits), "a long, b long"))
    packed = copies.join(crowded, "anchor", "left_semi").select("fingerprint").distinct()
    points = packed.select("fingerprint", F.explode(F.array(F.lit(0).cast("long"), *(
        F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))).alias("flip"))
    around = points.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")).agg(
        F.collect_set("fingerprint").alias("members"), F.max(F.col("flip") == 0).alias("centred"))
    hub = F.array_min("members") if max_bits == 2 else F.when(F.col("centred"), F.col("point"))
    hubs = around.where(F.size("members") > 1).select(F.explode("members").alias("a"), hub.alias("b"))
    return pairs.unionByName(hubs.where("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable through links.
    Equal fingerprints are one node, so a group of exact copies costs one row
    however large it is.  Null and empty texts have fingerprint 0 and are linked
    like any other; rows without a ``doc_id`` take part and never name a
    component; repeated rows are returned as often as they come; other columns
    are ignored.
    """
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = stage(connected_components(close_links(firsts, max_bits), "a", "b"), "roots")
    named = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id")
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")

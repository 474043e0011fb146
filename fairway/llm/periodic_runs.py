"""Word sequences that repeat back to back within a text, as stuck generators leave them.

A run is a stretch of words with a smallest period: words that far apart are
equal, and no neighbouring word continues it.  Runs are found from the suffixes
of the text.  Neighbours in suffix order are united by falling length of their
common prefix (the greatest first, as in Kruskal's spanning tree), and every
class of suffixes keeps its positions in text order.  Where a union makes two
positions neighbours in the text, their common prefix has exactly the length of
that union.  If they lie no farther apart than it is long, the stretch repeats
with that distance as its smallest period, and every run shows up so at its
first word.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run, and fewest repetitions of its period.
SHORTEST = 6
REPETITIONS = 4
_RUN = "struct<start:long, length:long, period:long>"
_FOUND = f"struct<n_runs:long, runs:array<{_RUN}>, strongest:{_RUN}, text:binary>"


def _numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words: where it first occurs."""
    first: dict[bytes, int] = {}
    return np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))


def _repeats(codes: np.ndarray, length: int) -> bool:
    """Whether ``length`` words in a row may occur twice; never false if they do."""
    if len(codes) <= length:
        return False
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mixed[:len(codes) - length + 1].copy()
    for i in range(1, length):
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += mixed[i:len(codes) - length + 1 + i]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def common_prefixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the words that each shares with the next.

    Suffixes are ranked by their first word, first two, four and so on until all
    ranks differ.  The ranks are kept, four bytes a word and doubling, and give
    the common prefixes.
    """
    n = len(codes)
    ranks = [codes.astype(np.int32) + 1]
    while True:
        step = 1 << len(ranks) - 1
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = ranks[-1][step:]
        distinct, rank = np.unique(ranks[-1].astype(np.int64) * (n + 1) + after, return_inverse=True)
        if len(distinct) == n:
            break
        ranks.append(rank.astype(np.int32) + 1)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        rank = np.append(ranks[level], np.int32(0))
        more = (rank[left] == rank[right]).astype(np.int64) << level
        left, right, shared = left + more, right + more, shared + more
    return order, shared


def _unite(large: list[int], small: list[int]) -> Iterable[tuple[int, int]]:
    """Put the positions ``small`` into ``large`` and yield pairs that are neighbours only now."""
    above = None
    for i in range(len(small) - 1, -1, -1):
        position = small[i]
        at = bisect(large, position)
        if at < len(large) and large[at] != above:
            yield position, large[at]
        if at and (i == 0 or small[i - 1] < large[at - 1]):
            yield large[at - 1], position
        large.insert(at, position)
        above = position


def periodic_runs(words: list[bytes], shortest: int = SHORTEST, repetitions: int = REPETITIONS) -> list[tuple[int, int, int]]:
    """All runs as ``start, length, period``, in this order.

    A run has at least ``shortest`` words and ``repetitions`` times its period;
    ``repetitions`` is 2 or more.
    """
    if repetitions < 2:
        raise ValueError("repetitions must be 2 or more")
    codes = _numbered(words)
    least = min(max(shortest - p, (repetitions - 1) * p) for p in range(1, max(shortest, 1) + 1))
    if not _repeats(codes, least):
        return []
    order, shared = common_prefixes(codes)
    joins = np.flatnonzero(shared >= least)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    classes: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}
    for a, b, prefix in zip(order[joins].tolist(), order[joins + 1].tolist(), shared[joins].tolist(), strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        for left, right in _unite(large, small):
            period = right - left
            if period + prefix >= max(shortest, repetitions * period):
                run = (right + prefix, period)
                starts[run] = min(left, starts.get(run, left))
        for position in (a, b, *small):
            classes[position] = large
    return sorted((start, end - start, period) for (end, period), start in starts.items())


def _without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, less those that any run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(w for w, inside in zip(words, np.cumsum(edges).tolist(), strict=False) if not inside)


def find_runs(docs: DataFrame, shortest: int = SHORTEST, repetitions: int = REPETITIONS) -> DataFrame:
    """Return ``doc_id, n_runs, runs, strongest, text`` for every row.

    Words are what stands between ASCII white space.  ``strongest`` is the run
    with most repetitions (then the first, then the shortest period), null
    without runs; ``text`` has each run's first period only, its words joined by
    spaces.  Null and empty texts have no runs and an empty ``text``; repeated
    rows are returned as often as they come; other columns are ignored.
    """
    def found(text: bytes | None) -> tuple:
        words = (text or b"").split()
        runs = periodic_runs(words, shortest, repetitions)
        strongest = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        return len(runs), runs, strongest, _without_repetitions(words, runs) if runs else b" ".join(words)

    @F.pandas_udf(_FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([found(t) for t in texts], columns=["n_runs", "runs", "strongest", "text"])

    rows = docs.select("doc_id", of(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
    return rows.withColumn("text", F.col("text").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the strongest run, and digests of all runs and of the text without them."""
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return find_runs(docs).select(
        "doc_id", "n_runs", "strongest.*", F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

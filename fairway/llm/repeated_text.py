"""Removal of passages that occur more than once, by prefix-partitioned suffix trees.

The suffixes of a document start at each of its words.  They are grouped by a
prefix, and each group's tree is built in memory: its internal nodes at least a
window deep are the repeated passages.  Three things keep this small:

* Only suffixes at sampled places are grouped: of the 8-word sequences in a window,
  the one with the smallest hash.  Equal windows choose the same sequence, so it
  serves as their prefix; a suffix brings along the words before it that its
  windows reach.
* A prefix that comes once in the corpus has no repeats and is dropped at once.
* A prefix with too many windows for a task is lengthened to the whole window.
  All suffixes under it are then one deep node, of which only the size is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm.common import same_document, stage

_PREFIX = 8
#: Windows under one prefix that a task may hold, at some 100 bytes each.
_GROUP_WINDOWS = 200_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rolled(hashes: np.ndarray, width: int, factor: np.uint64) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    found = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        found = found * factor + hashes[i:i + len(found)]
    found ^= found >> np.uint64(32)
    found *= _FACTORS[1]
    return found ^ found >> np.uint64(29)


def _prefixes(hashes: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Prefix, first and last window start of each run of windows that share their prefix.

    ``again`` tells whether the prefix also stands elsewhere in the same text.
    """
    least, width = _rolled(hashes, min(_PREFIX, window), _FACTORS[0]), 1
    ordered = np.sort(least)
    span = window - min(_PREFIX, window) + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    prefix = least[first]
    return {"prefix": prefix.view(np.int64), "first": first, "last": np.append(first[1:], len(least)) - 1,
            "again": np.isin(prefix, ordered[1:][ordered[1:] == ordered[:-1]])}


def _sampled(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch["text"]):
                words = _words(text)
                if len(words) >= window:
                    found.append(_prefixes(_hashes(words), window))
                    rows.append(np.full(len(found[-1]["prefix"]), row))
            if found:  # one frame a batch: a frame costs more than a usual text
                own = batch[["doc_id", "text_key"]].iloc[np.concatenate(rows)]
                yield own.assign(**{name: np.concatenate([f[name] for f in found]) for name in found[0]})
    return run


def deep_nodes(words: np.ndarray, ends: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each start, whether another start has the same ``depth`` words after it.

    ``ends`` gives for each word where its text ends.  The suffixes are ranked by
    1, 2, 4, ... words and at last by ``depth``; equal ranks are suffixes under
    one node of the tree.
    """
    rank, width = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while width < depth:
        step = min(width, depth - width)
        here = np.flatnonzero(np.arange(len(words)) + width + step <= ends)
        longer = np.full(len(words), -1, np.int64)
        longer[here] = np.unique(rank[here] * (len(words) + 1) + rank[here + step], return_inverse=True)[1]
        rank, width = longer, width + step
    return np.bincount(rank[starts], minlength=1)[rank[starts]] > 1


def _ranges(starts: np.ndarray, marked: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of marked, consecutive starts."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [(int(starts[a]), int(starts[b - 1])) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _trees(window: int):
    """Repeated window starts among suffixes that come sorted by prefix."""
    def grown(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t.split(b" ") for t in group["words"]]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.cumsum(sizes)
        n_starts = sizes - window + 1
        starts = np.concatenate([np.arange(n) + s for n, s in zip(n_starts, stops - sizes, strict=True)])
        marked = deep_nodes(_hashes([w for t in texts for w in t]), np.repeat(stops, sizes), starts, window)
        rows, at = [], 0
        for i, (n, first) in enumerate(zip(n_starts, group["first"], strict=True)):
            rows += [(i, a, b) for a, b in _ranges(np.arange(first, first + n), marked[at:at + n])]
            at += n
        found = np.array(rows, np.int64).reshape(-1, 3)
        return group[["doc_id", "text_key"]].iloc[found[:, 0]].assign(first=found[:, 1], last=found[:, 2])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            prefix = batch["prefix"].to_numpy()
            cut = int(np.searchsorted(prefix, prefix[-1]))
            if cut or rest and rest[-1]["prefix"].iloc[-1] != prefix[-1]:
                yield grown(pd.concat([*rest, batch.iloc[:cut]]))
                rest = []
            rest.append(batch.iloc[cut:])
        if rest:
            yield grown(pd.concat(rest))

    return run


def _cut_out(window: int, whole_windows: bool):
    """The words that each listed run of windows covers, or a 128-bit hash of each window."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text, runs in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["runs"], strict=True):
                words = _words(text)
                for r in runs:
                    first, last = r["first"], r["last"]
                    part = words[first:last + window]
                    if whole_windows:
                        hashes = _hashes(part)
                        one, two = (_rolled(hashes, window, f).view(np.int64) for f in _FACTORS)
                        rows += [(doc_id, key, int(a), int(b), first + i) for i, (a, b) in enumerate(zip(one, two, strict=True))]
                    else:
                        rows.append((doc_id, key, r["prefix"], first, b" ".join(part)))
            names = ["doc_id", "text_key", *(("one", "two", "first") if whole_windows else ("prefix", "first", "words"))]
            found = pd.DataFrame(rows, columns=names)
            yield found.astype({"doc_id": batch["doc_id"].dtype}) if len(rows) else found
    return run


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_key, first, last``: starts of windows that also start elsewhere.

    ``docs`` has ``doc_id, text_key, text``.  Rows that repeat are copies of each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = stage(docs.mapInPandas(_sampled(window), f"doc_id {kind}, text_key long, prefix long, first int, last int, again boolean"), "suffixes")
    n = F.col("last") - F.col("first") + 1
    shared = runs.groupBy("prefix").agg(F.count("*").alias("n_runs"), F.max("again").alias("again"), F.sum(n).alias("n_windows")).where(
        "n_runs > 1 OR again").select("prefix", (F.col("n_windows") > _GROUP_WINDOWS).alias("large"))
    kept = stage(runs.drop("again").join(shared, "prefix"), "shared")

    def listed(large: bool) -> DataFrame:
        # repeated rows have the same runs; each row of docs takes them once
        own = kept.where(F.col("large") == large).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last", "prefix")).alias("runs"))
        return docs.join(own, same_document(docs, own)).select(docs["doc_id"], docs["text_key"], "text", "runs")

    small = listed(False).mapInPandas(_cut_out(window, False), f"doc_id {kind}, text_key long, prefix long, first int, words binary")
    found = small.repartition("prefix").sortWithinPartitions("prefix").mapInPandas(
        _trees(window), f"doc_id {kind}, text_key long, first int, last int")
    if kept.where("large").isEmpty():
        return found
    whole = stage(listed(True).mapInPandas(_cut_out(window, True), f"doc_id {kind}, text_key long, one long, two long, first int"), "windows")
    nodes = whole.groupBy("one", "two").count().where("count > 1").drop("count")
    return found.unionByName(whole.join(nodes, ["one", "two"]).select("doc_id", "text_key", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row, without repeated passages.

    A word goes if it lies in ``window`` consecutive words that also start
    anywhere else, in the same document or another; all copies go, the first
    too.  ``text`` has the words left, joined by single spaces.  Words are what
    stands between ASCII white space.  Null texts have none; repeated rows are
    copies of each other; other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    repeats = stage(repeated_windows(docs, window), "repeats").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def left(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, ranges, strict=True):
            words = _words(text)
            kept, at = [], 0
            for first, last in sorted((r["first"], r["last"]) for r in own) if own is not None else ():
                kept += words[at:first]
                at = max(at, last + window)
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    joined = docs.join(repeats, same_document(docs, repeats), "left").select(docs["doc_id"], left("text", "ranges").alias("left"))
    return joined.select("doc_id", "left.*")

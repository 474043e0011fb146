"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds a posting (term, document, position) for each corpus word that
some benchmark text uses.  A phrase is looked up from its rarest terms: their
postings, moved back by the term's offset, must agree on where the phrase
starts.  Only at those few places are all its words compared.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.common import bind, same_document, small_side, stage

#: ASCII characters outside digits and letters; all others belong to words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The posting of this mark, which is no word, gives a document's length.
_END = "\n"
#: Lists that are intersected before a phrase's other words are compared.
_LISTS = 2
#: Places (16 bytes each) that may be broadcast to the documents.
_BROADCAST_PLACES = 1_000_000


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, phrase, terms``: every run of ``window`` words of each item's text.

    An item with fewer words is one phrase; one without words has none.
    ``phrase`` is a hash of the words in order.
    """
    runs = lambda w: F.when(F.size(w) > window, F.transform(
        F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.slice(w, i, window))).when(F.size(w) > 0, F.array(w))
    found = benchmark.select("item_id", F.explode(bind(_terms(_folded(F.col("text"))), runs)).alias("terms"))
    return found.select("item_id", F.xxhash64("terms").alias("phrase"), "terms").distinct()


def build_index(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Store ``term, doc_id, text_key, position`` for all words that occur in phrases.

    Each document also has one posting of the end mark, at its number of words.
    """
    used = phrases.select(F.explode("terms").alias("term")).distinct()
    end = docs.sparkSession.createDataFrame([(_END,)], "term string")
    used = small_side(stage(used.unionByName(end), "terms"))
    # the key and the words are worked out before the words become rows, so that no row carries the text
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(
        _terms(F.col("text")), F.array(F.lit(_END))).alias("words")).select(
        "doc_id", "text_key", F.posexplode_outer("words").alias("position", "word"))
    term = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(_folded(F.col("word")))
    return stage(words.withColumn("term", term).join(used, "term").select("term", "doc_id", "text_key", "position"), "postings")


def _rarest_first(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, n, ranked`` with the terms from rare to common, if the corpus has them all."""
    counts = index.groupBy("term").count()
    ranked = phrases.select("phrase", "terms").distinct().select(
        "phrase", F.size("terms").alias("n"), F.posexplode("terms").alias("offset", "term")).join(counts, "term").groupBy(
        "phrase", "n").agg(F.array_sort(F.collect_list(F.struct("count", "offset", "term"))).alias("ranked"))
    return ranked.where(F.size("ranked") == F.col("n"))


def exact_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``doc_id, text_key, hits``: where phrases occur, for each document that has any.

    ``hits`` lists ``start`` (from 0), ``n`` and ``phrase``, by start.
    """
    looked = _rarest_first(index, phrases).select("phrase", "n", F.posexplode(F.slice("ranked", 1, _LISTS)).alias("list", "t"))
    looked = small_side(stage(looked.select("phrase", "n", "list", "t.offset", "t.term"), "lookups"))
    # repeated rows repeat their postings, so lists are marked, not counted
    lists = F.bit_or(F.when(F.col("list") == 0, 1).otherwise(2)).alias("lists")
    places = stage(index.join(looked, "term").groupBy(
        "doc_id", "text_key", (F.col("position") - F.col("offset")).alias("start"), "phrase", "n").agg(lists)
        .where("start >= 0 AND (lists = 3 OR n = 1)").drop("lists"), "places")
    by_document = places.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n", "phrase")).alias("places"))
    if places.count() <= _BROADCAST_PLACES:
        by_document = F.broadcast(by_document)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    compared = bind(_terms(_folded(F.col("text"))), lambda w: F.filter(
        "places", lambda p: F.xxhash64(F.slice(w, p["start"] + 1, p["n"])) == p["phrase"]))
    found = texts.join(by_document, same_document(texts, by_document)).select(
        texts["doc_id"], texts["text_key"], F.array_sort(compared).alias("hits"))
    return found.where(F.size("hits") > 0).dropDuplicates(["doc_id", "text_key"])


def near_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """``doc_id, text_key, phrase, position``: loose occurrences, in any order.

    At each ``position`` stands the phrase's rarest term, with all its other
    terms at most ``within`` words away.
    """
    ranked = stage(_rarest_first(index, phrases), "ranked")
    rarest = small_side(ranked.select("phrase", F.col("ranked")[0]["term"].alias("term"),
                                      F.size(F.array_distinct("ranked.term")).alias("n_terms")))
    others = small_side(ranked.select("phrase", F.explode(F.array_distinct("ranked.term")).alias("term")))
    stretch = F.floor(F.col("position") / (within + 1))
    centres = index.join(rarest, "term").select("doc_id", "text_key", "phrase", "n_terms", F.col("position").alias("centre"), F.explode(
        F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    around = index.join(others, "term").withColumn("stretch", stretch)
    near = centres.join(around, same_document(centres, around) & (centres["phrase"] == around["phrase"])
                        & (centres["stretch"] == around["stretch"]) & (F.abs(F.col("position") - F.col("centre")) <= within))
    return near.groupBy(centres["doc_id"], centres["text_key"], centres["phrase"], F.col("centre").alias("position"), "n_terms").agg(
        F.count_distinct("term").alias("found")).where("found = n_terms").drop("n_terms", "found")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, text_key, n_words, n_hit, hits, items`` for every row of ``docs``.

    A benchmark item contaminates a document that has ``window`` consecutive
    words of it, or all its words if it has fewer.  ``n_hit`` counts the words
    inside such passages, ``items`` lists the items' ids as sorted strings.
    Words are runs of digits, letters and non-ASCII characters; A-Z count as
    a-z.  Null texts have no words.  Repeated rows each get their row, items that
    share an id are one; an empty benchmark hits nothing; other columns are
    ignored.
    """
    phrases = stage(benchmark_phrases(benchmark, window), "phrases")
    index = build_index(docs, phrases)
    matches = stage(exact_matches(docs, index, phrases), "matches")
    items = matches.select("doc_id", "text_key", F.explode("hits.phrase").alias("phrase")).join(
        phrases.select("phrase", "item_id"), "phrase").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    grown = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, h: F.struct(
        (a["n"] + F.greatest(F.lit(0), h["start"] + h["n"] - F.greatest(h["start"], a["end"]))).alias("n"),
        F.greatest(a["end"], h["start"] + h["n"]).alias("end")))
    hit = matches.select("doc_id", "text_key", "hits", grown["n"].alias("n_hit"))
    lengths = index.where(F.col("term") == _END).select("doc_id", "text_key", F.col("position").alias("n_words"))
    joined = reduce(lambda a, b: a.join(b, same_document(a, b), "left").select(
        *(a[c] for c in a.columns), *(b[c] for c in b.columns[2:])), [hit, items], lengths)
    return joined.select("doc_id", "text_key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         "hits", F.coalesce("items", F.array().cast("array<string>")).alias("items"))

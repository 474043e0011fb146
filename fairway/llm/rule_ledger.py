"""Quality rules recorded as one bit mask per document.

Every rule is evaluated once.  The ledger keeps the measurements and a mask of
the rules that failed; policies are named sets of rules, applied to the stored
mask, so a new policy or an ablation never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.common import bind, split_words

#: Rules in bit order, as conditions over the measurements that hold when a document fails.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}
#: Rules that each version of the policy applies.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}
#: Words in a window that counts as repeated text.
WINDOW = 8


def mask_of(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _covered(hashes: Column, width: int) -> Column:
    """Words under windows whose hash comes twice or more; ``hashes`` lists the windows in order."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, i: x["hash"].eqNullSafe(F.get(ordered, i)["hash"])
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = F.array_sort(F.transform(bind(ordered, repeated), lambda x: x["at"]))
    grown = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, at: F.struct(
        (a["n"] + at + width - F.greatest(at, a["end"])).alias("n"), (at + width).alias("end")))
    return grown["n"]


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in the array."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width)))
    counted = bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h, width)).otherwise(0))
    return F.when(F.size(words) > width, counted).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the measurements the rules use, for every row.

    Null and empty texts measure zero.  Repeated rows are measured each; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda kept: F.length(F.regexp_replace(text, kept, ""))
    of_words = bind(split_words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    of_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("twice")))
    found = docs.select("doc_id", of_words.alias("w"), of_lines.alias("l"), only(r"[^#*$%&|<>]+").alias("s"), only("[^A-Z]+").alias("c"))
    columns = {"n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "s", "n_dup_lines": "l.twice",
               "n_repeat_words": "w.n_repeat_words", "n_lines": "l.n", "n_capitals": "c"}
    return found.select("doc_id", *(F.col(path).cast("long").alias(name) for name, path in columns.items()))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every row and ``failed``, a bit for each rule that it fails."""
    bits = (F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values()))
    return measure(docs).withColumn("failed", sum(bits, F.lit(0)).cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a document's mask has none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(book: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Dropping the rule from the policy would keep exactly the latter.  The masks
    are counted first, so one row for each distinct mask reaches the rules.
    """
    masks = book.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(policy))).alias("mask")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit"))
                                for i, r in enumerate(RULES) if r in POLICIES[policy]))).alias("r")
    n_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return masks.select("mask", "count", rules).groupBy("r.rule").agg(
        n_if(F.col("mask").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        n_if(F.col("mask") == F.col("r.bit")).alias("n_only"))

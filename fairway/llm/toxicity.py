"""Toxic documents, learned from confirmed examples and unlabelled text.

A document is described by its words and their beginnings.  Those that confirmed
examples use more often than unlabelled text does become the terms of a logistic
model, trained by non-negative positive-unlabelled learning.  What counts is a
term's share of the words, since in a long text any word may come up by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm import pu_learning
from fairway.llm.common import stage

_LETTERS = re.compile(r"[^\W\d_]+")
_STARTS = (4, 5, 6)


def terms(text: str | None) -> set[str]:
    """Lower-case words, each ended by a space, and their first 4, 5 and 6 letters."""
    words = set(_LETTERS.findall((text or "").lower()))
    return {w + " " for w in words}.union(*({w[:n] for w in words} for n in _STARTS))


def shares(text: str | None, known: Collection[str]) -> dict[str, float]:
    """How often each known term comes in 100 words of the text, at most 1."""
    words, found = Counter(_LETTERS.findall((text or "").lower())), Counter()
    for word, n in words.items():
        for term in {word + " ", *(word[:k] for k in _STARTS)}:
            if term in known:
                found[term] += n
    return {t: min(1.0, 100 * n / words.total()) for t, n in found.items()}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = shares(text, self.weights)
        return float(pu_learning.sigmoid(np.float64(self.bias + sum(self.weights[t] * found[t] for t in sorted(found)))))


def train(texts: DataFrame, prior: float, n_terms: int = 512, least_positive: int = 5, least_gain: float = 20.0) -> ToxicityModel:
    """Fit a model on ``text, positive`` rows, a bounded sample.

    Terms must come in ``least_positive`` confirmed examples, and their
    log-likelihood ratio against unlabelled text must reach ``least_gain``.
    Without such terms every score is the prior.
    """
    @F.pandas_udf("array<string>")
    def listed(column: pd.Series) -> pd.Series:
        return column.map(lambda t: sorted(terms(t)))

    described = stage(texts.select("positive", "text", listed("text").alias("terms")), "described")
    sizes = {r["positive"]: r["count"] for r in described.groupBy("positive").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    counts = described.select("positive", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("positive").alias("p"), (F.count("*") - F.sum("positive")).alias("u"))
    p, u = F.col("p") / sizes[1], F.col("u") / sizes[0]
    both = (F.col("p") + F.col("u")) / (sizes[0] + sizes[1])
    gain = 2 * (F.col("p") * F.log(p / both) + F.when(F.col("u") > 0, F.col("u") * F.log(u / both)).otherwise(0))
    chosen = [r["term"] for r in counts.where((F.col("p") >= least_positive) & (p > 2 * u)).withColumn("gain", gain).where(
        F.col("gain") >= least_gain).orderBy(F.desc("gain"), "term").limit(n_terms).collect()]
    place = {t: i for i, t in enumerate(chosen)}

    @F.pandas_udf("binary")
    def measured(column: pd.Series) -> pd.Series:
        def row(text: str | None) -> bytes:
            values = bytearray(len(place))  # a byte a term: all that the driver gets of a text
            for term, share in shares(text, place).items():
                values[place[term]] = round(255 * share)
            return bytes(values)
        return column.map(row)

    found = described.select("positive", measured("text").alias("shares")).toPandas()
    features = np.frombuffer(b"".join(found["shares"]), np.uint8).reshape(len(found), len(chosen)) / np.float32(255)
    weights = pu_learning.fit(features, found["positive"].to_numpy(), prior)
    return ToxicityModel(dict(zip(chosen, map(float, weights), strict=False)), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, score_as: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to every row, replacing a column of that name.

    The whole text counts.  Null and empty texts have the score of a text
    without any toxic term.
    """
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return docs.withColumn(score_as, of("text"))


def learn_and_score(docs: DataFrame, labels: DataFrame, n_positive: int = 5000, n_unlabelled: int = 10000,
                    score_as: str = "toxicity") -> DataFrame:
    """Score ``docs`` by a model of ``labels.toxic`` and of their own unlabelled texts."""
    texts = pu_learning.training_texts(docs, labels, "toxic", n_positive, n_unlabelled)
    return score(docs, train(texts, pu_learning.class_prior(labels, "toxic")), score_as)

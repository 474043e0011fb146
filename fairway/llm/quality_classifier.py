"""Text quality, learned from trusted documents and unlabelled web text.

The shape of a text (symbols, capitals, repetition) is the input of a
logistic model, trained by non-negative positive-unlabelled learning.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm import pu_learning

_SYMBOLS = b"#*$%&|<>~^=+\\{}[]@_/"
_MARKS = b"!?"


def shape(text: str | None) -> list[float]:
    """Roots of the shares of symbols, marks, capitals and repetition, each from 0 to 1.5."""
    text = text or ""
    raw, words = text.encode("utf-8", "surrogatepass"), text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n = max(1, len(words))
    count = lambda kind: len(raw) - len(raw.translate(None, kind))
    again = lambda step: sum(map(eq, words, words[step:])) / n
    found = [count(_SYMBOLS) / n, count(_MARKS) / n, sum(map(str.isupper, words)) / n,
             again(1), again(2), again(3), 1 - len(set(lines)) / max(1, len(lines)), not words, len(raw) / n / 20]
    return [min(2.0, float(x)) ** 0.5 for x in found]


def train(texts: DataFrame, prior: float) -> np.ndarray:
    """Fit a model on ``text, positive`` rows, a bounded sample."""
    @F.pandas_udf("array<double>")
    def shapes(column: pd.Series) -> pd.Series:
        return column.map(shape)

    found = texts.select("positive", shapes("text").alias("shape")).toPandas()
    features = np.array(found["shape"].tolist(), np.float64).reshape(len(found), len(shape(None)))
    return pu_learning.fit(features, found["positive"].to_numpy(), prior)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every row, replacing a column of that name.

    The whole text counts; null texts score as empty ones do.
    """
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        shapes = np.array([shape(t) for t in texts], np.float64).reshape(len(texts), len(weights) - 1)
        return pd.Series(pu_learning.sigmoid(shapes @ weights[:-1] + weights[-1]))

    return docs.withColumn("quality_score", of("text"))


def learn_and_score(docs: DataFrame, labels: DataFrame, n_positive: int = 10000, n_unlabelled: int = 20000) -> DataFrame:
    """Score ``docs`` by a model of ``labels.quality`` and of their own unlabelled texts."""
    texts = pu_learning.training_texts(docs, labels, "quality", n_positive, n_unlabelled)
    return score(docs, train(texts, pu_learning.class_prior(labels, "quality")))

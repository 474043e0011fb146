"""Learning from trusted positives and unlabelled texts.

Unlabelled texts hold positives too, in a known share (the class prior).  The
risk on negatives is therefore taken as the risk on unlabelled texts less the
positives' part of it.  That difference can't be negative for the true risk, so
training turns back where it is (the non-negative estimator).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def class_prior(labels: DataFrame, label: str) -> float:
    """Share of positives among labelled documents outside the held-out fifth."""
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg(label)).first()[0]
    return min(max(share if share is not None else 0.5, 0.001), 0.999)


def training_texts(docs: DataFrame, labels: DataFrame, label: str, n_positive: int, n_unlabelled: int) -> DataFrame:
    """``text, positive``: a sample of confirmed positives, and one of all texts, labelled or not.

    The sample is bounded by the two numbers, whatever the size of the corpus,
    and drawn by a hash of the id; held-out documents are never in it.  Repeated
    rows of a drawn id all count.
    """
    draw = lambda ids, n: ids.where(~held_out(F.col("doc_id"))).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    positive = draw(labels.where(F.col(label) == 1), n_positive).select(F.col("doc_id").alias("drawn_id"), F.lit(1).alias("positive"))
    unlabelled = draw(docs, n_unlabelled).select("doc_id", F.lit(0))
    drawn = F.broadcast(positive.union(unlabelled))  # at most n_positive + n_unlabelled ids
    return docs.join(drawn, F.col("doc_id") == F.col("drawn_id")).select("text", "positive")


def fit(features: np.ndarray, positive: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
        decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model, the bias last, of least non-negative PU risk.

    Without positives or without unlabelled rows every score is the prior.
    """
    weights = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    p, u = (features[positive == kind].astype(np.float32, copy=False) for kind in (1, 0))
    if not len(p) or not len(u):
        return weights
    margin = lambda rows: rows @ weights[:-1].astype(np.float32) + weights[-1]
    mean = lambda pulls, rows: np.append(pulls.astype(np.float32) @ rows, pulls.sum()) / len(rows)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        zp, zu = margin(p), margin(u)
        sp, su = sigmoid(zp), sigmoid(zu)
        # the bounded loss of the second half keeps texts far from the border from outweighing it
        bounded = step > steps // 2
        loss = (lambda s, z: s) if bounded else (lambda s, z: np.logaddexp(0, z))
        pull = (lambda s: s * (1 - s)) if bounded else (lambda s: s)
        negative_risk = loss(su, zu).mean() - prior * loss(sp, zp).mean()
        toward = mean(pull(su), u) - prior * mean(pull(sp), p)
        slope = toward - prior * mean(pull(1 - sp), p) if negative_risk >= 0 else -toward
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

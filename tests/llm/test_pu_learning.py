"""Classifiers learned from positives and unlabelled text, on rows that they have not seen."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairway.llm import pu_learning, quality_classifier, toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_fit_recovers_the_border_without_negatives():
    draw = np.random.default_rng(1)
    positive, negative = draw.normal(1.5, 1, (4000, 2)), draw.normal(-1.5, 1, (4000, 2))
    rows = np.vstack([positive[:1000], positive[1000:2200], negative[:2800]])  # unlabelled: 30 % positive
    weights = pu_learning.fit(rows, np.repeat([1, 0], [1000, 4000]), 0.3)
    right = lambda x, sign: np.mean(sign * (x @ weights[:-1] + weights[-1]) > 0)
    assert right(positive[2200:], 1) > 0.95 and right(negative[2800:], -1) > 0.95


def corpus(spark, bad):
    """600 texts, every fourth changed by ``bad``; labels for two thirds of them."""
    texts = [" ".join(bad(prose(i, 60), random.Random(i)) if i % 4 == 0 else prose(i, 60)) for i in range(600)]
    docs = documents(spark, [*ODD_TEXTS, *texts], range(-len(ODD_TEXTS), 600))
    return docs, docs.where("doc_id >= 0 AND doc_id % 3 > 0").selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic", "int(doc_id % 4 > 0) AS quality")


@pytest.mark.parametrize(("learned", "column", "bad"), [
    (toxicity, "toxicity", lambda words, draw: [draw.choice(["grubwit", "snarlo", "vilefen"]) if draw.random() < 0.1 else w for w in words]),
    (quality_classifier, "quality_score", lambda words, draw: [w + "%%" for w in words]),
])
def test_held_out_texts(spark, learned, column, bad):
    docs, labels = corpus(spark, bad)
    scored = learned.learn_and_score(docs, labels).where(pu_learning.held_out(F.col("doc_id"))).where("doc_id >= 0").collect()
    wrong = [r.doc_id for r in scored if (r[column] > 0.5) != ((r.doc_id % 4 == 0) == (learned is toxicity))]
    assert len(scored) > 80 and len(wrong) <= 0.03 * len(scored), wrong
    assert all(0 <= r[column] <= 1 for r in learned.learn_and_score(docs, labels).collect())


@pytest.mark.parametrize(("learned", "column"), [(toxicity, "toxicity"), (quality_classifier, "quality_score")])
def test_without_labels_or_rows(spark, learned, column):
    docs, labels = corpus(spark, lambda words, draw: words)
    assert {round(r[column], 6) for r in learned.learn_and_score(docs, labels.limit(0)).collect()} == {0.5}
    assert learned.learn_and_score(docs.limit(0), labels).count() == 0


def test_toxicity_of_the_given_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    tested = toxicity.learn_and_score(docs, labels).join(labels, "doc_id").where(pu_learning.held_out(F.col("doc_id"))).select(
        (F.col("toxicity") >= 0.5).cast("int").alias("told"), "toxic").toPandas()
    assert (tested.told == tested.toxic).mean() > 0.97

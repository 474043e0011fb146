"""Secrets: positions by regular expression, held-out accuracy, and masking.  All credentials are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fairway.llm import secret_scan
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents

KEY = "a94f3c0e17bb52d86e21cc94d07f3ab15580de6c"
TEXTS = [*ODD_TEXTS, f'the token = "{KEY}" in prose', f"{KEY} {KEY}\nÉ {KEY}", "incomprehensibilitiesandmore of it", f'x token = "{KEY}"\n' * 3]


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.train(secret_scan.example_findings(spark))


def test_candidates_are_the_matches(spark):
    rows = secret_scan.candidates(documents(spark, TEXTS)).collect()
    expected = {(i, n, m.start(), m[0], t[:m.start()][-40:]) for i, t in enumerate(TEXTS) for n, m in enumerate(re.finditer("[A-Za-z0-9+/_=-]{20,}", t or ""))}
    got = {(r.doc_id, r.place, r.start, r.candidate) for r in rows}
    assert got == {e[:4] for e in expected} and len(rows) == len(expected)


def test_held_out_accuracy(spark):
    rows = secret_scan.example_findings(spark, 3000).withColumn("part", F.pmod(F.xxhash64("candidate"), F.lit(4)))
    model = secret_scan.train(rows.where("part > 0"))
    tested = model.transform(secret_scan._described(rows.where("part = 0")))
    assert tested.agg(F.avg((F.col("prediction") == F.col("is_secret")).cast("int"))).first()[0] > 0.95


def test_mask_keeps_everything_else(spark, model):
    docs = documents(spark, TEXTS)
    masked = {r.doc_id: r for r in secret_scan.mask(docs, secret_scan.scan(docs, model)).collect()}
    assert len(masked) == len(TEXTS) and all(masked[i].text == t for i, t in enumerate(ODD_TEXTS))
    assert masked[len(ODD_TEXTS)].text == 'the token = "<secret>" in prose'
    assert masked[len(TEXTS) - 1].text == 'x token = "<secret>"\n' * 3
    assert masked[len(TEXTS) - 2].text == TEXTS[-2]


def test_short_and_assigned_secrets(spark, model):
    # made-up credentials
    hidden = {"login with password: Tr0ub4!dor now": "login with password: <secret> now", f"API_KEY={KEY}": "API_KEY=<secret>",
              'passwd = "x9$Kq.27@v"': 'passwd = "<secret>"', f"VERY_LONG_SERVICE_ACCESS_TOKEN={KEY}": "VERY_LONG_SERVICE_ACCESS_TOKEN=<secret>",
              "DB_PASSWORD=pa.55!Word": "DB_PASSWORD=<secret>", "postgres://admin:s3c!Ret9x@db.example/main": "postgres://admin:<secret>@db.example/main"}
    plain = ["note: everything went well", "the token was stolen by someone", "see https://site.example/pages/about", "starts at time: 10:30:45"]
    docs = documents(spark, [*hidden, *plain])
    masked = {r.doc_id: r.text for r in secret_scan.mask(docs, secret_scan.scan(docs, model)).collect()}
    assert [masked[i] for i in range(len(masked))] == [*hidden.values(), *plain]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], SCHEMA)
    assert secret_scan.mask(docs, secret_scan.scan(docs, model)).count() == 0

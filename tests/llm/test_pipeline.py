"""Every stage on odd documents, and the digest queries that need whole tables.  All texts are made up."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from fairway.llm import queries
from tests.llm.rows import SCHEMA, prose

KEY = "a94f3c0e17bb52d86e21cc94d07f3ab15580de6c"
COLUMNS = f"{SCHEMA}, _key long, _id long, _toxicity double"


def _text(seed, n=80):
    return " ".join(prose(seed, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(i, " ".join("grubwit snarlo vilefen".split()[j % 3] if j % 4 == 0 else w for j, w in enumerate(prose(i, 60)))) for i in range(1000, 1100)]
    plain = [(i, _text(i)) for i in range(1100, 1300)]
    spark.createDataFrame([(i, int(i < 1100), 1) for i, _ in toxic + plain], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", _text(7, 40)), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [*toxic, *plain, (5, _text(1)), (5, _text(2)), (6, _text(1)), (None, _text(1)), (None, _text(3)), (None, _text(4)), (8, _text(5)), (8, _text(5)),
            (9, None), (10, ""), (None, None), (11, _text(7, 40) + " " + _text(8)), (12, f'{_text(9)} token = "{KEY}"')]
    _table(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{k % 2}", 0.5, "x", 1, 2, 9.0) for k, (i, t) in enumerate(rows)], COLUMNS).repartition(3)


def _kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert _kept(left) == _kept(docs.where("doc_id IS NULL OR doc_id NOT BETWEEN 1000 AND 1099"))


def test_one_of_each_group_stays(spark, folder):
    rows = [(5, _text(1)), (5, _text(2)), (6, _text(1)), (None, _text(1)), (None, _text(3)), (None, _text(4)), (None, _text(4)), (8, _text(5)), (8, _text(5)),
            (9, None), (10, ""), (None, None), (4, _text(6)), (3, _text(6) + " end")]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, _table(spark, rows), folder)
    kept = _kept(left)
    assert left.columns == _table(spark, rows).columns
    ended = kept.pop((3, _text(6) + " end")) + kept.pop((4, _text(6)), 0)  # near copies, or not, by the bits of their hashes
    assert ended in (1, 2)
    assert kept == Counter([(5, _text(1)), (5, _text(2)), (None, _text(3)), (None, _text(4)), (8, _text(5)), (9, None)])


def test_leaks_and_secrets(spark, folder):
    rows = [(1, _text(7, 40)), (1, _text(2)), (None, "x " + _text(7, 40)), (None, None), (2, ""), (2, ""), (3, f'token = "{KEY}"')]
    docs = _table(spark, rows)
    left = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert left.columns == docs.columns and _kept(left) == Counter([(1, _text(2)), (None, None), (2, ""), (2, ""), rows[-1]])
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.columns == docs.columns and _kept(masked) == Counter([*rows[:-1], (3, 'token = "<secret>"')])


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, folder, stage):
    assert stage(spark, _table(spark, []), folder).count() == 0


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {p.doc_id for p in pieces}
    assert ids >= {5, 8, 12, 1100, 1299} and not ids & {6, 11, 1000, 1099}
    assert not any(KEY in p.text for p in pieces)


def test_mixture_has_a_row_for_each_document(spark, tmp_path):
    rows = [(None, None)] * 3 + [(1, "")] * 2 + [(2, "a b c")] * 2 + [(3, _text(1))]
    _table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mixture(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").split())) for i, t in rows)

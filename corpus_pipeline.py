"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written as
Parquet and read again as the next one's ``docs``.  All but the last keep the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm import benchmark_index, mixture, secret_scan, simhash, toxicity
from fairway.llm.common import read_table, stage


def _free_name(docs: DataFrame) -> str:
    """A name that no column of the documents has, as it is longer than all."""
    return "_" + max(docs.columns, key=len)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity is under 0.5.

    Each row is judged by its own text; null and empty texts are not toxic.
    """
    name = _free_name(docs)
    rated = toxicity.learn_and_score(docs, read_table(spark, folder, "labels"), score_as=name)
    return rated.where(F.col(name) < 0.5).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of 3-word SimHashes within 2 bits, and all others.

    It is the one with the smallest id, of equal ids the one whose text has the
    smallest hash; documents without an id come last.  Of rows that repeat id and
    text one stays.  Texts without words are alike, so one of them stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"))
    groups = stage(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, max_bits=2).select("doc_id", "component_id"), "near")
    name = _free_name(docs)
    others = groups.where("component_id != doc_id").select(F.col("doc_id").alias(name)).distinct()
    left = docs.withColumn(name, key).join(others, name, "left_anti")
    repeated = stage(groups.where("component_id = doc_id").groupBy(F.col("doc_id").alias(name)).count().where("count > 1").select(name), "repeated")
    if not repeated.isEmpty():
        left = left.join(repeated, name, "left_anti").unionByName(left.join(repeated, name, "left_semi").dropDuplicates([name]))
    return left.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no run of 10 words with a benchmark item.

    Null and empty texts share none; of rows with one id, each is judged by its own text.
    """
    found = benchmark_index.contamination(docs, read_table(spark, folder, "benchmark"), window=10)
    hit = stage(found.where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "hit")
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_key"]), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with the credentials in their texts masked.

    Null and empty texts stay as they are, and so do repeated rows.
    """
    model = secret_scan.train(secret_scan.example_findings(spark))
    return secret_scan.mask(docs, secret_scan.scan(docs, model))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: pieces of text by slot, with sources at weights 5, 2 and 1.

    Documents without words give no piece; repeated rows are separate documents.
    """
    return mixture.mixed_texts(docs, mixture.mixture(docs, weights=(5, 2, 1), amount=1.5, most=2.0))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Text jobs over a folder of tables, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.llm import benchmark_index, chat_format, license_scan, mixture, quality_classifier, repeated_text, rule_ledger, secret_scan, simhash, toxicity, warc
from fairway.llm.chat_digests import conversation_digests
from fairway.llm.common import read_table
from fairway.llm.pu_learning import held_out
from fairway.session import run_folder


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by 3-word SimHash within 2 bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    book = rule_ledger.ledger(read_table(spark, folder, "documents"))
    return book.withColumns({"base_failed": ~rule_ledger.passes("base"), "kept": rule_ledger.passes("v1")})


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items, by shared runs of 10 words."""
    found = benchmark_index.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, repeats included."""
    mix = mixture.mixture(read_table(spark, folder, "documents"), weights=(5, 2, 1), amount=1.5, most=2.0)
    # a document without words doesn't move its source's count of words on, so repeated ones need a number
    unused = mix.withColumn("unused", F.when(F.col("slot").isNull(), F.monotonically_increasing_id()))
    return unused.groupBy("unused", "source", "row", "doc_id", "text_key", "size", "source_size", "target").agg(
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("taken")).select("doc_id", "source", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the ids is held out for tests."""
    return _scored(spark, folder, quality_classifier, "quality_score", 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the ids is held out for tests."""
    return _scored(spark, folder, toxicity, "toxicity", 0.5)


def _scored(spark: SparkSession, folder: str, classifier, score: str, threshold: float) -> DataFrame:
    found = classifier.learn_and_score(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                        (F.col(score) >= threshold).cast("int").alias("predicted"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur twice in the corpus."""
    found = repeated_text.remove_repeats(read_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a credential in the documents, and whether it is one."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    return secret_scan.scan(read_table(spark, folder, "documents"), model).drop("text_key")


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Digests of all conversations in the training format, read back from it.

    ``records`` has ``conv_id``, ``turn`` and ``record``, a variant of any known layout.
    """
    return conversation_digests(chat_format.format_turns(chat_format.canonical_turns(records)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents and its family."""
    docs = read_table(spark, folder, "documents")
    return license_scan.scan(docs, license_scan.train(spark, license_scan.paragraphs(docs).select("text")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list what the archives hold."""
    archive = run_folder(spark, "archive")
    warc.write_archives(read_table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

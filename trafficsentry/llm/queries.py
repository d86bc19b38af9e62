"""The training-data operators over a folder of tables, with their production parameters.

Each function takes a session and a folder that holds documents, benchmark, pages
and labels as Parquet tables, and reads the whole of what it needs. Texts that an
operator returns are given as digests here, so that results stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.llm import (
    exact_copies, host_trust, license_notices, line_labels, near_duplicates, phrase_index, repeated_passages, site_quality, source_mix,
    token_files, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def weighted_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    found = source_mix.mix_sources(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the written files."""
    return token_files.token_file_round_trip(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by its host's place in the link graph."""
    return host_trust.judge_pages(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items found."""
    found = phrase_index.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 35-word passages leaves of each document, as a digest."""
    found = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be good and harmless, by its text and its source."""
    docs = _table(spark, folder, "documents")
    return site_quality.classify_documents(docs, site_quality.train_text_model(docs, _table(spark, folder, "labels")))


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts of each document, and whether most of it is content."""
    docs = _table(spark, folder, "documents")
    return line_labels.judge_documents(docs, line_labels.train_field(docs, _table(spark, folder, "labels")))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, exactly or nearly."""
    return license_notices.notice_labels(_table(spark, folder, "documents"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the latest document of the same text, letter case aside."""
    return exact_copies.exact_copy_groups(_table(spark, folder, "documents"), keep_largest=True)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their leading principal components, each scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))

"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. The filtering stages and the mix
return the columns of documents; the last stage returns the list of written documents.
folder holds the tables that stages consult: labels and benchmark.

Rows that repeat an id stay or go together, except in the quality stage, which judges
each row; rows without an id are judged by themselves. Nulls in other columns, empty
texts and an empty table pass through each stage as its operator describes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.llm import near_duplicates, phrase_index, site_quality, source_mix, token_files
from trafficsentry.llm.row_keys import free_name, with_row_keys
from trafficsentry.session import checkpoint_folder, materialize

# Documents whose runs of five words are at least this similar are near copies.
NEAR_COPY_PERCENT = 80
BATCH_DOCUMENTS = 1000


def _bound_batches(spark: SparkSession) -> None:
    """Lowers the rows that Spark hands to Python at once. At its default of 10,000, a batch of texts takes tens of
    megabytes several times over, in memory that Spark keeps outside its heap."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_DOCUMENTS:
        spark.conf.set(setting, BATCH_DOCUMENTS)


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the dropped keys. These are written first: knowing their size, Spark need not shuffle texts if they are few."""
    return keyed.join(materialize(dropped, "dropped-documents"), dropped.columns[0], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier finds poor or toxic."""
    _bound_batches(spark)
    model = site_quality.train_text_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return site_quality.good_documents(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    _bound_batches(spark)
    key = free_name(docs, "_key")
    keyed = with_row_keys(docs, "doc_id", key)
    groups = near_duplicates.near_duplicate_groups(keyed, percent=NEAR_COPY_PERCENT, id_column=key)
    return _without(keyed, groups.groupBy(key).agg(F.bool_or("kept").alias("kept")).where("not kept").select(key)).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    _bound_batches(spark)
    key = free_name(docs, "_key")
    keyed = with_row_keys(docs, "doc_id", key)
    found = phrase_index.keyed_overlap(keyed.select(F.col(key).alias("id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(keyed, found.where("contaminated").select(F.col("id").alias(key))).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of words."""
    _bound_batches(spark)
    key, copy = free_name(docs, "_key"), free_name(docs, "_copy")
    keyed = with_row_keys(docs, "doc_id", key)
    mixed = source_mix.mix_sources(keyed, id_column=key).where("copies > 0").groupBy(key).agg(F.first("copies").alias(copy))
    return keyed.join(mixed, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy)))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents as token files and lists them as read back."""
    _bound_batches(spark)
    return token_files.token_file_round_trip(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in folder; each result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs

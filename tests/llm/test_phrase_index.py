"""The filter that keeps documents without candidate places out of the shuffle."""

from pyspark.sql import functions as F

from trafficsentry.llm import phrase_index


def test_filter_keeps_every_wanted_document_and_few_others(spark):
    wanted = spark.range(0, 3000, 7)
    texts = spark.range(3000).select("id", F.lit(b"x").alias("text"), phrase_index._filter_slot().alias("slot"))
    filtered = texts.mapInArrow(phrase_index._filtered_batches(phrase_index._id_filter(wanted)), "id long, text binary")
    kept = {row.id for row in filtered.collect()}
    assert set(range(0, 3000, 7)) <= kept
    assert len(kept) < wanted.count() + 20

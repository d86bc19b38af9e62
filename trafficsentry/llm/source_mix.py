"""Mix sources to target weights.

Each source gets a budget of words by its weight, at most three times its own size.
A budget is filled with complete epochs first: every document once, or twice. What is
left is a weighted sample without replacement (Efraimidis-Spirakis): each document
draws an exponential key scaled by its quality weight, and documents are taken in key
order, passing over those that are longer than what is still open; one more, of the
size nearest to what no other fits, closes the budget.
The draw depends on the document's id alone, so repeated runs agree.

A source may hold a third of all documents: its running sum is made from sorted
ranges of bounded size and one offset for each, never in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficsentry.llm.words import SPACED, find_words, in_parts, text_bytes
from trafficsentry.operators.ordering import with_positions
from trafficsentry.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
LEAST_QUALITY = 0.05

_LETTERS = np.zeros(256, np.int64)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_VISIBLE = (~SPACED.separators).astype(np.int64)


def _size_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        data, offsets = text_bytes(batch["text"])
        letters, visible = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_LETTERS, _VISIBLE))
        share = np.diff(letters[offsets]) / np.maximum(np.diff(visible[offsets]), 1)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["source"], pa.array(find_words(data, offsets, SPACED, hashed=False).counts),
             pa.array(np.maximum(share, LEAST_QUALITY))], ["id", "source", "size", "quality"])


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds target to sources (source, source_size), whose targets sum to the size of all.

    Sources in code point order, null last, take the weights in turn. A target stops at
    most_epochs times its source; what that leaves over goes to the others by weight.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = materialize(
        with_positions(sources, order, "place").select(
            "source", "source_size", (most_epochs * F.col("source_size")).cast("double").alias("most"),
            F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight")),
        "sources")
    # Words for each unit of weight: it rises until no source without a full target is above its limit.
    rate, total = 0.0, ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    while True:
        full = F.col("most") <= F.col("weight") * rate
        used, open_weight = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        following = (total - used) / open_weight if open_weight else rate
        if following <= rate:
            break
        rate = following
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * rate).alias("target"))


def _of_source(rows: DataFrame, sources: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Adds columns of sources to rows of the same source; null is a source like any other."""
    return rows.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source"), how).select("p.*", *(f"s.{c}" for c in columns))


def _with_words_up_to(rows: DataFrame, column: str) -> DataFrame:
    """Adds up_to, the sum of column over a source's rows in key order, each row included."""
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "range").agg(F.sum(column).alias("words")).select(
        "source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("key", "id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("up_to", F.sum(column).over(within)).alias("p")
        .join(offsets.alias("o"), F.expr("p.source <=> o.source and p.range = o.range"))
        .select("p.*", "o.offset").withColumn("up_to", F.col("up_to") + F.col("offset")).drop("offset"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, source, size (words), source_size, target,
    copies (0 to most_epochs) and taken (size times copies). Quality is the share of
    letters among a text's visible bytes, so that documents of symbols are drawn last.
    Null and empty texts have no words, draw like others and add nothing. The sources
    together keep the size of the input; each comes as near to its target as one more
    document can bring it. Repeated ids draw equal keys. Other columns are ignored.
    """
    sized = materialize(
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(source_column).cast("string").alias("source"),
                    F.col(text_column).cast("binary").alias("text"))
        .mapInArrow(_size_batches, "id long, source string, size long, quality double")
        .withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs), "targets")
    # 53 bits of hash as a number between 0 and 1, never either.
    draw = (F.shiftrightunsigned(F.xxhash64(F.coalesce("id", F.lit(-1)), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = sized.withColumn("key", -F.log(draw) / F.col("quality"))
    ranges = materialize(
        keyed.repartitionByRange("source", "key", "id", "row").withColumn("range", F.spark_partition_id()), "sorted-ranges")
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rest = F.col("target") - epochs * F.col("source_size")
    budgeted = materialize(
        _of_source(_with_words_up_to(ranges, "size"), targets, "source_size", "target").withColumn("epochs", epochs.cast("int")).withColumn("rest", rest)
        .withColumn("drawn", F.col("up_to") <= F.col("rest")).drop("up_to"), "budgeted")
    # The first document that is too long ends a draw; it goes on with the later ones that fit what is left.
    while True:
        left = materialize(
            budgeted.groupBy("source").agg((F.first("rest") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0))).alias("left")), "budget-left")
        fitting = _of_source(budgeted, left, "left").withColumn("words", F.when(F.expr("not drawn and size <= left"), F.col("size")).otherwise(0))
        if fitting.where("words > 0").isEmpty():
            break
        budgeted = materialize(
            _with_words_up_to(fitting, "words").withColumn("drawn", F.expr("drawn or words > 0 and up_to <= left"))
            .drop("left", "words", "up_to"), "budgeted")
    # What the drawn documents leave open goes to the one whose size comes nearest to it, if that brings the source closer.
    others = _of_source(budgeted.where("not drawn and size > 0"), left, "left")
    last = materialize(
        others.withColumn("off", F.abs(F.col("size") - F.col("left"))).where("off < left")
        .groupBy("source").agg(F.min_by("row", F.struct("off", "key", "id", "row")).alias("last")), "last-documents")
    extra = F.col("drawn") | F.coalesce(F.col("last") == F.col("row"), F.lit(False))
    return (
        _of_source(budgeted, last, "last", how="left")
        .withColumn("copies", F.col("epochs") + extra.cast("int"))
        .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))

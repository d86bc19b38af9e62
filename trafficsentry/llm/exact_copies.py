"""Exact copies of texts, found by merging sorted runs of digests as a tree.

1. Each partition writes its texts' digests as a run, sorted by digest.
2. The runs are merged in rounds. The binary number of a run's holder is replaced piece
   by piece, DIGIT_BITS in each round, by bits of the digest. In a round the 16 runs
   whose numbers differ in that piece alone exchange parts: each of them ends up with
   one part of the digests, merged from all 16. After the last round every digest has
   one holder, and no holder ever has them all.
3. At every level the merged run keeps one entry for each text: the row that stays so
   far, and how many rows have the text. Entries merge only if digest, length and a
   second, independent hash agree.
4. Each row then looks up its text's entry. Only texts that occur more than once are
   looked up, so the look-up is small where copies are rare.

A text that a third of all rows share is a single entry in each run once merging begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.session import materialize

# Bits exchanged in a round, and rounds: there are 2^12 runs to merge. With more partitions, some write to the same run.
DIGIT_BITS = 4
ROUNDS = 3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SAME = ["digest", "n_bytes", "check"]


def folded(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def digest_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, a number of its own, and its text's digest, in one sorted run per partition."""
    texts = docs.select(F.col(id_column).alias("id"), folded(F.col(text_column)).alias("text"))
    runs = texts.select(
        "id", F.monotonically_increasing_id().alias("row"), (F.spark_partition_id() % (1 << DIGIT_BITS * ROUNDS)).cast("bigint").alias("holder"),
        F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("check"))
    return materialize(runs.sortWithinPartitions("digest"), "digest-runs")


def merge_runs(runs: DataFrame, keep_largest: bool) -> DataFrame:
    """One entry for each distinct text: stays (the row that stays) and copies (its number of rows)."""
    choose = F.max if keep_largest else F.min
    # Rows without an id stay only if no other row has the text.
    named = F.col("id").isNotNull() if keep_largest else F.col("id").isNull()
    merged = runs.select(*_SAME, "holder", F.struct(named.alias("named"), "id", "row").alias("stays"), F.lit(1).cast("bigint").alias("copies"))
    place = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("bigint")
    for level in range(ROUNDS):
        piece = F.lit((1 << DIGIT_BITS) - 1 << DIGIT_BITS * level)
        holder = F.col("holder") - F.col("holder").bitwiseAND(piece) + place.bitwiseAND(piece)
        merged = (
            merged.withColumn("holder", holder).groupBy("holder", *_SAME)
            .agg(choose("stays").alias("stays"), F.sum("copies").alias("copies")))
    return merged.drop("holder")


def exact_copy_groups(docs: DataFrame, keep_largest: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with the row that stays of those with the same text.

    Returns one row per input row: the id, keep_id (id of the row that stays: the
    smallest, or the largest with keep_largest), group_size, kept, and text_sha256 of the
    compared text in lower-case hex. Texts are compared after lower-casing A-Z only; null
    counts as empty. Of rows that repeat both id and text one stays. A row without an id
    stays only if all rows with its text have none; keep_id is null then. An empty table
    gives an empty result. Other columns are ignored.
    """
    runs = digest_runs(docs, id_column, text_column)
    repeated = merge_runs(runs, keep_largest).where("copies > 1")
    found = runs.join(repeated.withColumnRenamed("stays", "other"), _SAME, "left")
    alone = F.col("copies").isNull()
    return found.select(
        F.col("id").alias(id_column), F.when(alone, F.col("id")).otherwise(F.col("other.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("other.row") == F.col("row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))

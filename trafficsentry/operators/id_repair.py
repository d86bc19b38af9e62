"""Link ids that match nothing exactly to the ids they were probably meant to be.

Two ids within one edit of each other share a text once a character, or none, is taken
out of each. Every id is filed under all such texts, so likely pairs meet in an
equi-join; the edit distance then confirms them. No id is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def comparable_id(text: Column) -> Column:
    """The id without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(text), CAPITALS, CAPITALS.lower())


def deletion_neighbours(text: Column) -> Column:
    """The text, and the text without each one of its characters."""
    size = F.char_length(text)
    without = lambda n: F.concat(F.substring(text, F.lit(1), n - 1), F.substring(text, n + 1, size))
    return F.array_distinct(F.concat(F.array(text), F.when(size > 0, F.transform(F.sequence(F.lit(1), size), without)).otherwise(F.array().cast("array<string>"))))


def nearest_ids(lost: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """For each lost id, how far the nearest known ids are (0 or 1 edits, else null), and how many there are.

    Both tables hold distinct ids in column. likely_id is the nearest known id, as written, if there is one alone.
    """
    filed = lambda ids, name: ids.select(
        F.col(column).alias(name), comparable_id(F.col(column)).alias(f"{name}_text")).withColumn("neighbour", F.explode(deletion_neighbours(F.col(f"{name}_text"))))
    # Spark judges the filed ids by the size of the ids alone, and would send all of them to every task.
    pairs = filed(lost, "lost").join(filed(known, "known").hint("merge"), "neighbour").select("lost", "known", F.levenshtein("lost_text", "known_text").alias("distance"))
    close = pairs.where("distance <= 1").distinct().groupBy("lost", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("known").alias("one"))
    nearest = close.groupBy("lost").agg(F.min(F.struct("distance", "candidates", "one")).alias("best"))
    return lost.join(nearest, F.col(column) == F.col("lost"), "left").select(
        column, "best.distance", F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.one")).alias("likely_id"))

"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread_by: str, buckets: int = DEFAULT_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group under order, with their rank 1..k.

    Rows are first ranked inside (group, hash bucket of spread_by), so a group
    with millions of rows is split over many tasks; only the k best of each
    bucket - at most k * buckets rows per group - meet in the final ranking.
    The order must be total (end with a unique key) for ranks to be exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    candidates = (
        df.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_b")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)

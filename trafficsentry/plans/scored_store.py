"""Scored groups stored in subscriber order, so that a few subscribers can be looked up without reading the rest.

Rows are range-partitioned and sorted by subscriber, then hour; a busy subscriber's rows spread over several files.
Parquet keeps the least and largest subscriber id of each row group and page, and a Bloom filter of the ids in each row
group. A look-up turns its ids into a bounded number of conditions that the scan checks against those, and skips what
can't hold any of them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.plans import detection
from trafficsentry.plans.watchlist import SERIES_COLUMNS, watchlist_ids_of
from trafficsentry.session import checkpoint_folder
from trafficsentry.sources.tables import SessionTables

ROW_GROUP_BYTES = 16 << 20
# Conditions that a look-up hands to the scan. Longer lists share them, as ranges of ids.
MOST_RANGES = 128


def store_scored(scored: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Writes scored groups to path, which must not exist yet."""
    (
        scored.repartitionByRange("IdSubscriber", "hour", "IdSession").sortWithinPartitions("IdSubscriber", "hour", "IdSession", "IdPSX")
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#IdSubscriber", "true")
        .parquet(path))


def id_ranges(ids: DataFrame, most: int = MOST_RANGES) -> list[tuple[int, int]]:
    """At most so many ranges that hold all of ids (a column Id without nulls), with about as many ids in each.

    Up to that number of distinct ids, each has a range of its own.
    """
    ids = ids.distinct()
    ends = ids.agg(F.percentile_approx("Id", [n / most for n in range(1, most)], 100 * most)).first()[0] or []
    # A range goes from above one end up to the next.
    ranges = ids.groupBy(F.size(F.filter(F.lit(ends).cast("array<bigint>"), lambda end: end < F.col("Id"))))
    return sorted((r.low, r.high) for r in ranges.agg(F.min("Id").alias("low"), F.max("Id").alias("high")).collect())


def _any_of(conditions: list[Column]) -> Column:
    """Joins conditions in pairs, so that the expression stays shallow."""
    while len(conditions) > 1:
        conditions = [reduce(Column.__or__, conditions[n : n + 2]) for n in range(0, len(conditions), 2)]
    return conditions[0] if conditions else F.lit(False)


def rows_in_ranges(spark: SparkSession, path: str, ranges: list[tuple[int, int]]) -> DataFrame:
    """The stored rows of subscribers in any of the ranges, both ends included."""
    subscriber = F.col("IdSubscriber")
    return spark.read.parquet(path).where(_any_of([
        subscriber == F.lit(low) if low == high else (subscriber >= F.lit(low)) & (subscriber <= F.lit(high)) for low, high in ranges]))


def stored_groups(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The stored groups of the subscribers in ids (a column Id; nulls and repeats count for nothing)."""
    ids = ids.select(F.col("Id").cast("bigint").alias("Id")).where("Id is not null")
    found = rows_in_ranges(spark, path, id_ranges(ids))
    return found.join(ids, found.IdSubscriber == ids.Id, "left_semi")


def subscriber_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stores all scored groups by subscriber and looks up those of the watchlist's subscribers."""
    tables = SessionTables(spark, folder)
    path = f"{checkpoint_folder(spark).rstrip('/')}/scored-by-subscriber-{uuid.uuid4().hex}"
    store_scored(detection.scored(tables), path)
    return stored_groups(spark, path, watchlist_ids_of(tables)).select(*SERIES_COLUMNS)

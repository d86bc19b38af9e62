"""Positions of rows in a global sort order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsentry.session import reliable_checkpoint

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """df sorted by order with a column name holding positions 1..n.

    The sort range-partitions the rows; each row's id encodes its partition and
    its index inside it. After materialising that result once (so both uses
    below see the same rows), the per-partition row counts - one small row per
    partition - become offsets, and position = offset + index + 1. Rows that
    tie on the whole order take consecutive positions in some order.
    """
    ids = reliable_checkpoint(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    index = F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ids.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
        .drop("_part", "_offset", "_id")
    )


def with_group_positions(df: DataFrame, group: str, order: list[Column], name: str = "seq") -> DataFrame:
    """df with positions 1..n within each group, sorted by order.

    All groups are numbered in one global sort, and each group's first position is taken
    off again, so a very long group is spread over tasks like any other rows.
    """
    placed = with_positions(df, [F.col(group).asc_nulls_first(), *order], "_position")
    first = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_position").alias("_first"))
    return (
        placed.join(first, F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(name, F.col("_position") - F.col("_first") + 1).drop("_group", "_first", "_position"))

"""Hourly rollup of cleaned session lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.functions import truncate_to_hour

GROUP_KEYS = ["IdSession", "IdSubscriber", "hour", "IdPSX"]
ROLLUP_COLUMNS = GROUP_KEYS + ["TurnOn", "Traffic", "UpTx", "DownTx"]


def keep_attributable(clean: DataFrame) -> DataFrame:
    """Lines with a session, a subscriber, a known switch and a parsed start time."""
    return clean.where(
        F.col("IdSession").isNotNull() & F.col("IdSubscriber").isNotNull()
        & F.col("TurnOn").isNotNull() & F.col("IdPSX").isNotNull()
    )


def with_hour(df: DataFrame, ts_col: str = "TurnOn") -> DataFrame:
    return df.withColumn("hour", truncate_to_hour(F.col(ts_col)))


def hourly_rollup(clean: DataFrame, counted: Column | None = None, more_keys: tuple[str, ...] = (),
                  **more_totals: Column) -> DataFrame:
    """One row per (IdSession, IdSubscriber, hour, IdPSX) with summed bytes.

    Bytes count toward the start hour; a repeated line counts each time; TurnOn
    is the group's earliest start. Partial aggregation runs before the shuffle.
    Lines without a parsed start time are dropped by a test on the aggregate
    (count of start times > 0) rather than a row filter: a filter on the parsed
    time would be pushed below the projection and parse every line twice.
    With counted, only lines where it is true contribute, and groups without
    such a line are dropped, again without a row filter. more_keys names further columns to group by, more_totals further
    aggregates of a group's lines.
    """
    keyed = clean.where(
        F.col("IdSession").isNotNull() & F.col("IdSubscriber").isNotNull() & F.col("IdPSX").isNotNull()
    )
    use = F.col("TurnOn").isNotNull() if counted is None else (F.col("TurnOn").isNotNull() & counted)
    only = lambda c: F.when(use, F.col(c))
    return (
        with_hour(keyed)
        .groupBy(*more_keys, *GROUP_KEYS)
        .agg(
            F.min(only("TurnOn")).alias("TurnOn"),
            F.sum(only("Traffic")).alias("Traffic"),
            F.sum(only("UpTx")).alias("UpTx"),
            F.sum(only("DownTx")).alias("DownTx"),
            F.count_if(use).alias("_timed"),
            *[total.alias(name) for name, total in more_totals.items()],
        )
        .where(F.col("_timed") > 0)
        .select(*more_keys, *ROLLUP_COLUMNS, *more_totals)
    )


def merge_rollups(parts: DataFrame) -> DataFrame:
    """Combine partial rollups of the same groups (from several batches) into one row each."""
    return (
        parts.groupBy(*GROUP_KEYS)
        .agg(
            F.min("TurnOn").alias("TurnOn"),
            F.sum("Traffic").alias("Traffic"),
            F.sum("UpTx").alias("UpTx"),
            F.sum("DownTx").alias("DownTx"),
        )
        .select(*ROLLUP_COLUMNS)
    )

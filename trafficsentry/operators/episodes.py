"""Runs of flagged consecutive hourly rows as episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anomaly_episodes(scored: DataFrame) -> DataFrame:
    """One row per run of flagged rows whose streak rises by one from 1.

    A streak only grows from the last row of an hour to the first row of the
    next hour, so a row with streak s >= 2 belongs to the run that started s - 1
    hours earlier at the last row of that hour; a row with streak 1 starts its
    own run. Runs are then plain groups - no window over a subscriber's rows.
    """
    flagged = scored.where(F.col("streak") >= 1)
    last_in_hour = scored.groupBy("IdSubscriber", "hour").agg(
        F.max(F.struct("IdSession", "IdPSX")).alias("last")
    ).select(
        "IdSubscriber", F.col("hour").alias("start_hour"),
        F.col("last.IdSession").alias("_ls"), F.col("last.IdPSX").alias("_lp"),
    )
    starts = flagged.withColumn(
        "start_hour", F.timestamp_add("HOUR", -(F.col("streak") - 1), F.col("hour"))
    )
    single = starts.where(F.col("streak") == 1).select(
        "*", F.col("IdSession").alias("first_session"), F.col("IdPSX").alias("first_psx")
    )
    chained = (
        starts.where(F.col("streak") >= 2)
        .join(last_in_hour, ["IdSubscriber", "start_hour"], "inner")
        .withColumn("first_session", F.col("_ls"))
        .withColumn("first_psx", F.col("_lp"))
        .drop("_ls", "_lp")
    )
    members = single.unionByName(chained)
    return (
        members.groupBy("IdSubscriber", "start_hour", "first_session", "first_psx")
        .agg(
            F.max("hour").alias("end_hour"),
            F.count(F.lit(1)).alias("length"),
            F.sum("UpTx").alias("UpTx"),
            F.sum("DownTx").alias("DownTx"),
        )
        .select("IdSubscriber", "start_hour", "first_session", "first_psx", "end_hour", "length", "UpTx", "DownTx")
    )

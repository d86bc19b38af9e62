"""Series of listed subscribers for charting, and the listed ids without data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.functions import hour_number
from trafficsentry.operators import clean, rollup, scoring
from trafficsentry.plans import detection
from trafficsentry.sources.tables import SessionTables

SERIES_COLUMNS = ["IdSubscriber", "hour", "IdSession", "IdPSX", "Traffic", "UpTx", "DownTx", "Hacked_long"]


def watchlist_ids_of(tables: SessionTables) -> DataFrame:
    return tables.watchlist().select(F.col("Id").cast("bigint").alias("Id")).where(F.col("Id").isNotNull()).distinct()


def listed_scored(tables: SessionTables) -> DataFrame:
    """Scored groups of listed subscribers over their whole history.

    Streaks depend only on a subscriber's own rows, so the lines are narrowed to
    listed subscribers before the rollup rather than after scoring.
    """
    ids = watchlist_ids_of(tables).select(F.col("Id").alias("IdSubscriber"))
    lines = detection.cleaned(tables).join(ids, "IdSubscriber", "left_semi")
    return scoring.score_sessions(rollup.hourly_rollup(lines))


def watchlist_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-null subscriber ids on the watchlist."""
    return watchlist_ids_of(SessionTables(spark, folder))


def watchlist_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored hourly group of every listed subscriber, flagged or not."""
    return listed_scored(SessionTables(spark, folder)).select(*SERIES_COLUMNS)


def order_series(series: DataFrame) -> DataFrame:
    """Series rows in chart order: by subscriber, then hour, session and switch.

    A global sort range-partitions on the whole order, so a subscriber with a
    very long series spreads over several partitions instead of one.
    """
    return series.orderBy("IdSubscriber", "hour", "IdSession", "IdPSX")


def watchlist_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Listed subscribers without a single usable session line."""
    tables = SessionTables(spark, folder)
    ids = watchlist_ids_of(tables).select(F.col("Id").alias("IdSubscriber"))
    # Only listed subscribers matter, each once: the busiest one's lines never meet in one task.
    lines = tables.session_records().join(ids, "IdSubscriber", "left_semi")
    usable = rollup.keep_attributable(clean.clean_session_records(lines, tables.catalog)).select("IdSubscriber").distinct()
    return ids.join(usable, "IdSubscriber", "left_anti")


def watchlist_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form chart data: one row per listed group and metric, anomalies marked."""
    series = listed_scored(SessionTables(spark, folder))
    return series.unpivot(
        ["IdSubscriber", "hour", "IdSession", "IdPSX", "Hacked_long"],
        ["Traffic", "UpTx", "DownTx"], "metric", "bytes",
    ).select("IdSubscriber", "hour", "IdSession", "IdPSX", "metric", "bytes", F.col("Hacked_long").alias("anomaly"))


def watchlist_gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series of listed subscribers from first to last hour, silent hours as zeros."""
    series = listed_scored(SessionTables(spark, folder))
    per_hour = series.groupBy("IdSubscriber", "hour").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx"), F.sum("Traffic").alias("Traffic"),
        F.bool_or("Hacked_long").alias("anomaly"),
    )
    span = per_hour.groupBy("IdSubscriber").agg(
        F.min(hour_number(F.col("hour"))).alias("lo"), F.max(hour_number(F.col("hour"))).alias("hi")
    )
    grid = span.select("IdSubscriber", F.explode(F.sequence("lo", "hi")).alias("n")).select(
        "IdSubscriber",
        F.timestamp_add("HOUR", F.col("n"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("hour"),
    )
    return grid.join(per_hour, ["IdSubscriber", "hour"], "left").select(
        "IdSubscriber", "hour",
        F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
        F.coalesce("UpTx", F.lit(0.0)).alias("UpTx"),
        F.coalesce("DownTx", F.lit(0.0)).alias("DownTx"),
        F.coalesce("Traffic", F.lit(0.0)).alias("Traffic"),
        F.coalesce("anomaly", F.lit(False)).alias("anomaly"),
    )


def watchlist_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per listed subscriber: present, hours active and flagged, longest streak, traffic."""
    tables = SessionTables(spark, folder)
    ids = watchlist_ids_of(tables).select(F.col("Id").alias("IdSubscriber"))
    per_sub = listed_scored(tables).groupBy("IdSubscriber").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if("Hacked_long").alias("flagged_groups"),
        F.max("streak").alias("max_streak"),
        F.sum("Traffic").alias("traffic"),
    )
    return ids.join(per_sub, "IdSubscriber", "left").select(
        "IdSubscriber",
        F.col("groups").isNotNull().alias("present"),
        F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
        F.coalesce("flagged_groups", F.lit(0)).cast("bigint").alias("flagged_groups"),
        F.coalesce("max_streak", F.lit(0)).cast("bigint").alias("max_streak"),
        F.coalesce("traffic", F.lit(0.0)).alias("traffic"),
    )

"""The report kept day by day, so that one day can be rebuilt without touching the others.

Each rebuild of a day is written as a new version, followed by a mark that names the day.
Readers take each day's latest marked version: a rebuild that was cut short is never seen,
and a day that no longer has suspicious traffic becomes empty.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.plans.detection import reprocess_day_rows
from trafficsentry.sources.tables import SessionTables
from trafficsentry.streaming.log_tables import latest_per_key, read_log, write_batch


def store_report_day(tables: SessionTables, store: str, day: str) -> None:
    """Rebuilds the stored report's rows of one calendar day (such as '2024-03-10') from the whole history."""
    version = time.time_ns()
    date = F.lit(day).cast("date").alias("day")
    write_batch(reprocess_day_rows(tables, day).select("*", date), f"{store}/rows", version)
    write_batch(tables.spark.range(1).select(date), f"{store}/days", version)


def stored_report(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored report over all days, or None before the first day is stored."""
    days = read_log(spark, f"{store}/days")
    return None if days is None else latest_per_key(read_log(spark, f"{store}/rows"), ["day"], days)

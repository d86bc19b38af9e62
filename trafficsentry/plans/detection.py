"""The detection chain: cleaned lines, hourly rollup, scores and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry import DEFAULT_MIN_STREAK, DEFAULT_THRESHOLD
from trafficsentry.operators import clean, enrich, rollup, scoring
from trafficsentry.operators.ordering import with_positions
from trafficsentry.sources.tables import SessionTables


def cleaned(tables: SessionTables, records: DataFrame | None = None) -> DataFrame:
    records = tables.session_records() if records is None else records
    return clean.clean_session_records(records, tables.catalog)


def hourly(tables: SessionTables, records: DataFrame | None = None) -> DataFrame:
    return rollup.hourly_rollup(cleaned(tables, records))


def scored(tables: SessionTables, threshold: float = DEFAULT_THRESHOLD,
           min_streak: int = DEFAULT_MIN_STREAK, records: DataFrame | None = None) -> DataFrame:
    return scoring.score_sessions(hourly(tables, records), threshold, min_streak)


def directory(tables: SessionTables) -> DataFrame:
    types = enrich.client_types(tables.individuals(), tables.companies())
    return enrich.report_directory(tables.subscribers(), tables.accounts(), tables.plans(), types)


def report_rows(tables: SessionTables, threshold: float = DEFAULT_THRESHOLD,
                min_streak: int = DEFAULT_MIN_STREAK, keep: list[str] | None = None,
                rollup_df: DataFrame | None = None) -> DataFrame:
    """The report, optionally carrying group columns (hour, IdSession, IdPSX) along."""
    groups = scoring.sustained_groups(hourly(tables) if rollup_df is None else rollup_df, threshold, min_streak)
    return enrich.attach_report(groups, directory(tables), keep)


def clean_session_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every session line tagged with its switch, with parsed start time and numeric bytes."""
    return cleaned(SessionTables(spark, folder))


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Upload and download bytes per session, subscriber, start hour and switch."""
    return hourly(SessionTables(spark, folder))


def score_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly groups with ratio, flag and streak of flagged consecutive rows."""
    return scored(SessionTables(spark, folder))


def compromise_report(spark: SparkSession, folder: str) -> DataFrame:
    """The suspicious-activity report: each flagged group with client, type and plan."""
    return report_rows(SessionTables(spark, folder))


def sustained_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The report restricted to the second and later rows of flagged streaks."""
    return report_rows(SessionTables(spark, folder), min_streak=2)


def ordered_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report in subscriber timeline order with each row's position (seq)."""
    rows = report_rows(SessionTables(spark, folder), keep=["hour", "IdSession", "IdPSX"])
    order = [
        F.col("Id").asc(), F.col("hour").asc(), F.col("IdSession").asc(), F.col("IdPSX").asc(),
        F.col("UID").asc(), F.col("Type").asc(), F.col("IdPlan").asc_nulls_first(),
        F.col("TurnOn").asc_nulls_first(),
    ]
    return with_positions(rows, order, "seq").select(
        "seq", "Id", "hour", "IdSession", "IdPSX", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"
    )


REPROCESS_DAY = "2024-03-10"


def reprocess_day_rows(tables: SessionTables, day: str) -> DataFrame:
    """The report rows of one calendar day, with streaks scored over all days."""
    rows = report_rows(tables, keep=["hour"])
    return rows.where(F.col("hour").cast("date") == F.lit(day).cast("date")).select(
        "hour", "Id", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"
    )


def reprocess_day(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report's slice for 2024-03-10, rebuilt from the whole history."""
    return reprocess_day_rows(SessionTables(spark, folder), REPROCESS_DAY)

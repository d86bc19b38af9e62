"""What late lines change: flags with and without lines past the lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.operators import lateness, rollup, scoring
from trafficsentry.operators.rollup import GROUP_KEYS
from trafficsentry.plans import detection
from trafficsentry.plans.analytics import with_landing
from trafficsentry.sources.tables import SessionTables


def on_time_rollup(tables: SessionTables, lateness_hours: int = lateness.DEFAULT_LATENESS_HOURS) -> DataFrame:
    """The hourly rollup over lines that landed within the lateness limit."""
    lines = with_landing(tables, detection.cleaned(tables))
    return rollup.hourly_rollup(lines, lateness.on_time(F.col("landed_at"), F.col("TurnOn"), lateness_hours))


def late_line_flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose flag differs between on-time lines and all lines, or which only late lines have.

    One rollup holds a group's sums over all its lines next to those over its on-time lines. A flag depends on these sums
    alone, so nothing is scored or joined; on_time_flag is null for a group without on-time lines.
    """
    tables = SessionTables(spark, folder)
    lines = with_landing(tables, detection.cleaned(tables))
    counted = F.col("TurnOn").isNotNull() & lateness.on_time(F.col("landed_at"), F.col("TurnOn"))
    groups = rollup.hourly_rollup(
        lines, early_lines=F.count_if(counted), early_up=F.sum(F.when(counted, F.col("UpTx"))),
        early_down=F.sum(F.when(counted, F.col("DownTx"))))
    flags = groups.select(
        *GROUP_KEYS, F.when(F.col("early_lines") > 0, scoring.is_anomalous(F.col("early_up"), F.col("early_down"))).alias("on_time_flag"),
        scoring.is_anomalous(F.col("UpTx"), F.col("DownTx")).alias("final_flag"))
    return flags.where(F.col("on_time_flag").isNull() | (F.col("on_time_flag") != F.col("final_flag")))

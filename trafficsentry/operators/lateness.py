"""Which lines arrive in time: a line counts when its file landed at most
49 hours after the line's start hour (the hour itself plus 48 hours)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.functions import hour_number

DEFAULT_LATENESS_HOURS = 48


def on_time(landed_at: Column, turn_on: Column, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> Column:
    """True when landed_at (an instant) is at most hour + 1h + lateness after the start hour,
    the start time read as UTC. Null times give false."""
    hour_start = hour_number(turn_on).cast("double") * 3600.0
    limit = hour_start + (lateness_hours + 1) * 3600.0
    return F.coalesce(F.unix_seconds(landed_at).cast("double") <= limit, F.lit(False))


def split_on_time(lines: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> tuple[DataFrame, DataFrame]:
    """(counted, too_late) cleaned lines with a landed_at column."""
    flag = on_time(F.col("landed_at"), F.col("TurnOn"), lateness_hours)
    marked = lines.withColumn("_on_time", flag)
    return marked.where("_on_time").drop("_on_time"), marked.where(~F.col("_on_time")).drop("_on_time")

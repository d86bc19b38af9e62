"""Hours without data between hours that have some."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficsentry.functions import hour_number


def hour_of_number(number: F.Column) -> F.Column:
    """The hour that is so many hours after 1970-01-01 00:00."""
    return F.timestamp_add("HOUR", number, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def coverage_gaps(active: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The longest stretches of hours in which a key has no row.

    active holds the distinct (key, hour) with data; its earliest and latest hour bound the
    time looked at. keys holds every key once, with or without data. An hour before the
    first and one after the last stand as neighbours at both ends of each key's hours, so a
    gap always lies between two neighbours and no grid of all hours is built.
    """
    span = active.agg(F.min(hour_number(F.col("hour"))).alias("first"), F.max(hour_number(F.col("hour"))).alias("last")).first()
    if span.first is None:
        return active.select(key, F.col("hour").alias("gap_start"), F.col("hour").alias("gap_end"), F.lit(0).cast("bigint").alias("hours"))
    ends = F.explode(F.array(F.lit(span.first - 1), F.lit(span.last + 1)))
    hours = active.select(key, hour_number(F.col("hour")).alias("n")).join(keys.select(key), key, "left_semi").unionByName(keys.select(key, ends.alias("n")))
    following = F.lead("n").over(Window.partitionBy(key).orderBy("n"))
    gaps = hours.withColumn("next", following).where(F.col("next") - F.col("n") > 1)
    return gaps.select(
        key, hour_of_number(F.col("n") + 1).alias("gap_start"), hour_of_number(F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("n") - 1).cast("bigint").alias("hours"))

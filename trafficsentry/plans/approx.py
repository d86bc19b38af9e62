"""Approximate distinct counts, quantiles and heavy hitters for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.operators import scoring
from trafficsentry.plans import detection
from trafficsentry.session import materialize
from trafficsentry.sources.tables import SessionTables

# HyperLogLog++ relative standard deviation: 1%, well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subscribers per switch and day, with exact group counts."""
    hourly = detection.hourly(SessionTables(spark, folder))
    return hourly.groupBy("IdPSX", F.col("hour").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.approx_count_distinct("IdSubscriber", DISTINCT_RSD).alias("approx_subscribers"),
    )


def approx_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the ratio per switch."""
    g = scoring.with_up_down_ratio(detection.hourly(SessionTables(spark, folder)))
    q = F.percentile_approx("up_down_ratio", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return g.groupBy("IdPSX").agg(F.count(F.lit(1)).alias("groups"), q.alias("q")).select(
        "IdPSX", "groups", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_talkers(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Subscribers carrying at least share of all traffic.

    Per-subscriber totals are one partial-then-final aggregation over the
    rollup; the grand total is a single number. The totals are exact, so
    every subscriber at or above the share is reported and none below it.
    """
    # Written once: the grand total and the selection both read it, the lines are read once.
    per_sub = materialize(
        detection.hourly(SessionTables(spark, folder)).groupBy("IdSubscriber").agg(F.sum("Traffic").alias("est_traffic")),
        "subscriber-traffic",
    )
    total = per_sub.agg(F.sum("est_traffic")).first()[0] or 0.0
    return per_sub.where(F.col("est_traffic") >= F.lit(share * total)).select(
        "IdSubscriber", "est_traffic",
        (F.col("est_traffic") / F.lit(total if total else None)).alias("est_share"),
    )

"""From single flagged hours to incidents: whole clients, turning points, peers and changes between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficsentry import DEFAULT_THRESHOLD
from trafficsentry.operators import clean, enrich, rollup, scoring, turning_points
from trafficsentry.operators.ordering import with_positions
from trafficsentry.plans import analytics, detection
from trafficsentry.session import materialize
from trafficsentry.sources.tables import SessionTables

GROUP = ["IdSession", "IdSubscriber", "hour", "IdPSX"]


def client_wide_compromise(spark: SparkSession, folder: str) -> DataFrame:
    """Clients and days on which two or more of the client's subscribers were flagged."""
    tables = SessionTables(spark, folder)
    links = enrich.subscriber_links(tables.subscribers()).where("IdSubscriber IS NOT NULL AND UID IS NOT NULL").distinct()
    linked = links.groupBy("UID").agg(F.count(F.lit(1)).alias("linked")).where("linked > 1")
    # One row per subscriber and day, so that a busy subscriber's groups don't meet its clients one by one.
    flagged = scoring.sustained_groups(detection.hourly(tables)).groupBy("IdSubscriber", F.col("hour").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("Traffic").alias("traffic"))
    clients = flagged.join(links, "IdSubscriber").groupBy("UID", "day").agg(
        F.count(F.lit(1)).alias("flagged_subscribers"), F.sum("groups").alias("flagged_groups"), F.sum("traffic").alias("flagged_traffic"))
    return clients.where("flagged_subscribers > 1").join(linked, "UID").select(
        "UID", "day", "linked", "flagged_subscribers", "flagged_groups", "flagged_traffic")


def subscriber_streak_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many streaks of each length began on each switch and day."""
    return analytics.anomaly_episodes(spark, folder).groupBy(
        F.col("first_psx").alias("IdPSX"), F.col("start_hour").cast("date").alias("day"), "length").agg(F.count(F.lit(1)).alias("streaks"))


def account_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each subscriber's traffic turned upload-heavy and when it turned back."""
    series = materialize(analytics.subscriber_hourly_series(spark, folder), "hourly-series")
    return turning_points.turning_points(series, DEFAULT_THRESHOLD)


def plan_peer_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each flagged hourly group's rank by ratio among all hourly groups of its tariff plan.

    A plan can hold most of all traffic, so no task ranks a plan by itself: all groups are
    numbered in one range-partitioned sort by plan and falling ratio. The groups before the first
    of an equal ratio, less those of earlier plans, are the higher ones.
    """
    tables = SessionTables(spark, folder)
    members = (
        enrich.subscriber_links(tables.subscribers()).join(enrich.client_plans(tables.accounts()), "UID")
        .where("IdSubscriber IS NOT NULL AND IdPlan IS NOT NULL").select("IdSubscriber", "IdPlan").distinct())
    scored = scoring.flag_anomalies(scoring.with_up_down_ratio(detection.hourly(tables)))
    peers = scored.join(members, "IdSubscriber").select("IdPlan", *GROUP, "up_down_ratio", "Hacked")
    placed = with_positions(peers, [F.col("IdPlan").asc(), F.col("up_down_ratio").desc()], "position")
    plans = placed.groupBy("IdPlan").agg(F.min("position").alias("begin"), F.count(F.lit(1)).alias("peers"))
    equals = placed.groupBy("IdPlan", "up_down_ratio").agg(F.min("position").alias("first"), F.bool_or("Hacked").alias("wanted")).where("wanted")
    ranks = equals.join(plans, "IdPlan").select("IdPlan", "up_down_ratio", "peers", (F.col("first") - F.col("begin")).alias("higher"))
    return placed.where("Hacked").join(ranks, ["IdPlan", "up_down_ratio"]).select(
        "IdPlan", *GROUP, "up_down_ratio", "peers", "higher", (F.col("higher") / F.col("peers")).alias("share_higher"))


def changes_between_runs(landed: DataFrame, reported: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """What each day's run of the report changes against the run before.

    landed is the hourly rollup of the lines that landed on each day (run_day); reported
    holds the subscribers that can appear in the report. A group changes only on days on
    which lines of it landed, so running sums over its own days give every run's state.
    """
    days = Window.partitionBy(*GROUP).orderBy("run_day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = landed.select("run_day", *GROUP, *[F.sum(name).over(so_far).alias(name) for name in ("Traffic", "UpTx", "DownTx")])
    runs = scoring.flag_anomalies(scoring.with_up_down_ratio(sums), threshold)
    before = F.coalesce(F.lag("Hacked").over(days), F.lit(False))
    compared = runs.select("run_day", *GROUP, "Hacked", "Traffic", before.alias("before"), F.lag("Traffic").over(days).alias("earlier"))
    change = F.when(F.col("Hacked") & F.col("before"), "updated").when(F.col("Hacked"), "new").when(F.col("before"), "withdrawn")
    return (
        compared.withColumn("change", change).where("change IS NOT NULL").join(reported, "IdSubscriber", "left_semi")
        .select("run_day", *GROUP, "change", F.when(F.col("before"), F.col("earlier")).alias("old_traffic"), F.when(F.col("Hacked"), F.col("Traffic")).alias("new_traffic")))


def report_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, withdrawn and updated groups of every nightly run of the report, one run per day on which files landed."""
    tables = SessionTables(spark, folder)
    landed = tables.table("session_files").select("file_name", F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("run_day"))
    records = tables.session_records().join(landed, "file_name")
    cleaned = clean.clean_session_records(records, tables.catalog, carry=("run_day",))
    return changes_between_runs(rollup.hourly_rollup(cleaned, more_keys=("run_day",)), detection.directory(tables).select("IdSubscriber"))


def write_run_changes(changes: DataFrame, output: str) -> None:
    """Write each run's changes as a data set of its own, output/run_day=<day>."""
    changes.write.mode("overwrite").partitionBy("run_day").parquet(output)

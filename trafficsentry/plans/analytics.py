"""Traffic series, profiles and summaries built on the rollup and the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficsentry.functions import epoch_seconds_of_ntz, hour_number, safe_ratio, truncate_to_hour
from trafficsentry.operators import episodes, scoring, topk
from trafficsentry.plans import detection
from trafficsentry.session import materialize
from trafficsentry.sources.tables import SessionTables

SWEEP_THRESHOLDS = [0.5, 0.75, 0.9, 0.924, 0.95, 1.0, 1.5, 2.0]


def hourly_series(hourly: DataFrame) -> DataFrame:
    return (
        hourly.groupBy("IdSubscriber", "hour")
        .agg(
            F.count_distinct("IdSession").alias("sessions"),
            F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx"), F.sum("Traffic").alias("Traffic"),
        )
        .withColumn("ratio", safe_ratio(F.col("UpTx"), F.col("DownTx")))
    )


def subscriber_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's traffic per hour over all sessions and switches."""
    return hourly_series(detection.hourly(SessionTables(spark, folder)))


def rolling_24h_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Upload and download over the trailing 24 hours at every active hour.

    The window runs over the per-hour series (one row per active hour), so a
    subscriber's partition is bounded by the hours it was active.
    """
    series = hourly_series(detection.hourly(SessionTables(spark, folder))).withColumn("_hn", hour_number(F.col("hour")))
    w = Window.partitionBy("IdSubscriber").orderBy("_hn").rangeBetween(-23, 0)
    return series.select(
        "IdSubscriber", "hour",
        F.count(F.lit(1)).over(w).alias("active_hours"),
        F.sum("UpTx").over(w).alias("up_24h"),
        F.sum("DownTx").over(w).alias("down_24h"),
    ).withColumn("ratio_24h", safe_ratio(F.col("up_24h"), F.col("down_24h")))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's traffic by hour of day: days seen, totals and mean."""
    series = hourly_series(detection.hourly(SessionTables(spark, folder)))
    return (
        series.groupBy("IdSubscriber", F.hour("hour").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum("Traffic").alias("traffic"), F.sum("UpTx").alias("upload"))
        .withColumn("mean_traffic", F.col("traffic") / F.col("days"))
    )


def flagged_groups(tables: SessionTables) -> DataFrame:
    """Hourly groups with ratio and plain flag (no streaks)."""
    return scoring.flag_anomalies(scoring.with_up_down_ratio(detection.hourly(tables)))


def subscriber_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic totals and flagged group counts per subscriber."""
    g = flagged_groups(SessionTables(spark, folder))
    return g.groupBy("IdSubscriber", F.col("hour").cast("date").alias("day")).agg(
        F.count_distinct("IdSession").alias("sessions"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if("Hacked").alias("flagged_groups"),
        F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx"), F.sum("Traffic").alias("Traffic"),
    )


def daily_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: hourly groups, flagged groups and subscribers, flagged traffic."""
    g = flagged_groups(SessionTables(spark, folder))
    return g.groupBy(F.col("hour").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if("Hacked").alias("flagged_groups"),
        F.count_distinct(F.when(F.col("Hacked"), F.col("IdSubscriber"))).alias("flagged_subscribers"),
        F.sum(F.when(F.col("Hacked"), F.col("Traffic")).otherwise(F.lit(0.0))).alias("flagged_traffic"),
    )


def subscriber_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When and on which switch each subscriber first appears."""
    hourly = detection.hourly(SessionTables(spark, folder))
    return hourly.groupBy("IdSubscriber").agg(
        F.min("TurnOn").alias("first_turnon"),
        F.min_by("IdPSX", F.struct("TurnOn", "IdPSX")).alias("first_psx"),
        F.max("TurnOn").alias("last_turnon"),
        F.count_distinct(F.col("hour").cast("date")).alias("active_days"),
    )


def traffic_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: share of traffic carried by the busiest subscriber and the busiest ten."""
    hourly = detection.hourly(SessionTables(spark, folder))
    # Daily traffic per subscriber feeds both the totals and the top ten; it is
    # written once so the lines behind it are not read and parsed twice.
    daily = materialize(
        hourly.groupBy(F.col("hour").cast("date").alias("day"), "IdSubscriber").agg(F.sum("Traffic").alias("t")),
        "daily-traffic",
    )
    totals = daily.groupBy("day").agg(
        F.sum("t").alias("total"),
        F.count(F.lit(1)).alias("subscribers"),
        F.max_by("IdSubscriber", F.struct(F.col("t"), (-F.col("IdSubscriber")).alias("neg"))).alias("top_subscriber"),
        F.max("t").alias("top_t"),
    )
    top10 = topk.top_k_per_group(
        daily, ["day"], [F.col("t").desc(), F.col("IdSubscriber").asc()], 10, spread_by="IdSubscriber"
    ).groupBy("day").agg(F.sum("t").alias("top10_t"))
    share = lambda c: F.when(F.col("total") != 0, F.col(c) / F.col("total"))
    return totals.join(top10, "day", "left").select(
        "day", "subscribers", "top_subscriber",
        share("top_t").alias("top_share"), share("top10_t").alias("top10_share"),
    )


def switch_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sessions, subscribers and bytes per switch and hour."""
    c = detection.cleaned(SessionTables(spark, folder))
    return switch_load(c)


def switch_load(clean_lines: DataFrame) -> DataFrame:
    """Per (IdPSX, hour): lines, distinct sessions and subscribers, bytes.

    Lines without a parsed time fall into a null hour group that a test on the
    aggregate drops (a row filter on the time would parse every line twice).
    """
    from trafficsentry.functions import truncate_to_hour
    lines = clean_lines.where(F.col("IdPSX").isNotNull())
    return (
        lines.groupBy("IdPSX", truncate_to_hour(F.col("TurnOn")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("IdSession").alias("sessions"),
            F.count_distinct("IdSubscriber").alias("subscribers"),
            F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx"),
            F.count("TurnOn").alias("_timed"),
        )
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Groups, subscribers and traffic each candidate threshold would flag.

    Per subscriber, one pass computes flagged counts and traffic for every
    threshold plus its largest ratio; a subscriber is flagged at t exactly when
    that largest ratio exceeds t. No distinct count is needed.
    """
    g = scoring.with_up_down_ratio(detection.hourly(SessionTables(spark, folder)))
    ratio = F.when(~F.isnan("up_down_ratio"), F.col("up_down_ratio"))
    aggs = [F.max(ratio).alias("max_ratio")]
    for i, t in enumerate(SWEEP_THRESHOLDS):
        above = ratio > F.lit(t)
        aggs += [F.count_if(above).alias(f"g{i}"), F.sum(F.when(above, F.col("Traffic")).otherwise(0.0)).alias(f"t{i}")]
    per_sub = g.groupBy("IdSubscriber").agg(*aggs)
    totals = []
    for i, t in enumerate(SWEEP_THRESHOLDS):
        totals += [
            F.sum(f"g{i}").alias(f"g{i}"),
            F.count_if(F.col("max_ratio") > F.lit(t)).alias(f"s{i}"),
            F.sum(f"t{i}").alias(f"t{i}"),
        ]
    overall = per_sub.agg(*totals)
    rows = F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"),
                 F.coalesce(F.col(f"g{i}"), F.lit(0)).cast("bigint").alias("flagged_groups"),
                 F.col(f"s{i}").cast("bigint").alias("flagged_subscribers"),
                 F.coalesce(F.col(f"t{i}"), F.lit(0.0)).alias("flagged_traffic"))
        for i, t in enumerate(SWEEP_THRESHOLDS)
    ])
    return overall.select(F.inline(rows))


def subscriber_max_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's longest streak, flagged groups and traffic."""
    return scoring.longest_streaks(scoring.flag_anomalies(scoring.with_up_down_ratio(detection.hourly(SessionTables(spark, folder)))))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of flagged consecutive hourly rows with start, end, length and bytes."""
    return episodes.anomaly_episodes(detection.scored(SessionTables(spark, folder)))


def report_by_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """One line per flagged subscriber: first and last flagged hour, count, traffic, longest streak."""
    s = detection.scored(SessionTables(spark, folder)).where("Hacked_long")
    return s.groupBy("IdSubscriber").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("flagged_groups"), F.sum("Traffic").alias("flagged_traffic"),
        F.max("streak").alias("max_streak"),
    )


def report_summary(report: DataFrame, by: list[str]) -> DataFrame:
    return report.groupBy(*by).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("Id").alias("subscribers"),
        F.count_distinct("UID").alias("clients"),
        F.sum("Traffic").alias("traffic"),
    )


def plan_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows, subscribers, clients and traffic per tariff plan."""
    return report_summary(detection.report_rows(SessionTables(spark, folder)), ["IdPlan", "TurnOn"])


def client_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows, subscribers, clients and traffic per client type."""
    return report_summary(detection.report_rows(SessionTables(spark, folder)), ["Type"])


def disabled_plan_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of clients whose tariff plan is switched off."""
    tables = SessionTables(spark, folder)
    off = tables.plans().where(F.col("Enabled") == F.lit(False)).select(F.col("Id").cast("int").alias("IdPlan"))
    links = (
        tables.subscribers().select(F.col("IdOnPSX").alias("IdSubscriber"), F.col("IdClient").alias("UID"))
        .join(tables.accounts().select(F.col("Id").alias("UID"), F.col("IdPlan").cast("int").alias("IdPlan")), "UID")
        .join(off, "IdPlan")
        .where(F.col("IdSubscriber").isNotNull())
        .select("IdSubscriber", "UID", "IdPlan").distinct()
    )
    per_sub = detection.hourly(tables).groupBy("IdSubscriber").agg(
        F.count(F.lit(1)).alias("g"), F.sum("Traffic").alias("t")
    )
    return (
        links.join(per_sub, "IdSubscriber", "left")
        .groupBy("UID", "IdPlan")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("groups"),
            F.coalesce(F.sum("t"), F.lit(0.0)).alias("traffic"),
        )
    )


_TWO_32 = 4294967296.0


def exact_decimal(x: F.Column) -> F.Column:
    """The exact value of a double as decimal(38,6), for |x| below 2^95.

    A plain cast goes through the double's text form and can be off in the last
    digits. Here x = hi * 2^32 + lo with hi a whole number and |lo| < 2^32; both
    parts are exact doubles and small enough to convert exactly.
    """
    hi = F.floor(x / F.lit(_TWO_32))
    lo = x - hi * F.lit(_TWO_32)
    return hi.cast("decimal(38,0)") * F.lit(4294967296).cast("decimal(38,0)") + lo.cast("decimal(38,6)")


def exact_sum(col: str) -> F.Column:
    """A sum of doubles that does not depend on the order rows are added in.

    The exact values are summed as decimals and the total rounded once, so a
    ranking on the sum is the same however the rows are partitioned. Values
    beyond 2^95 or a decimal overflow fall back to the plain double sum.
    """
    small = F.abs(F.col(col)) < F.lit(2.0 ** 95)
    exact = F.try_sum(F.when(small, exact_decimal(F.col(col))))
    all_small = F.bool_and(F.coalesce(small, F.lit(True)))
    return F.when(all_small & exact.isNotNull(), exact.cast("double")).otherwise(F.sum(col))


def top_upload_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 subscribers with the most uploaded bytes, ranked."""
    per_sub = detection.hourly(SessionTables(spark, folder)).groupBy("IdSubscriber").agg(
        exact_sum("UpTx").alias("UpTx"), exact_sum("DownTx").alias("DownTx"), exact_sum("Traffic").alias("Traffic")
    )
    top = per_sub.orderBy(F.col("UpTx").desc(), F.col("IdSubscriber").asc()).limit(100)
    w = Window.orderBy(F.col("UpTx").desc(), F.col("IdSubscriber").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "IdSubscriber", "UpTx", "DownTx", "Traffic")


def with_landing(tables: SessionTables, lines: DataFrame) -> DataFrame:
    files = tables.table("session_files").select("file_name", "landed_at")
    return lines.join(files, "file_name", "left")


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per switch and day: lines landing more than 6 or 24 hours after their start hour."""
    tables = SessionTables(spark, folder)
    # A file lands at one time, so its lines of an hour are late together: they are counted before the join.
    per_hour = detection.cleaned(tables).groupBy("file_name", "IdPSX", truncate_to_hour(F.col("TurnOn")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("TurnOn").alias("first_start"))
    c = with_landing(tables, per_hour.where(F.col("IdPSX").isNotNull() & F.col("first_start").isNotNull()))
    landed = F.unix_seconds(F.col("landed_at")).cast("double")
    hour_end = (hour_number(F.col("hour")) + 1).cast("double") * 3600.0

    def later_than(hours: int) -> F.Column:
        return F.sum(F.when(landed - hour_end > hours * 3600.0, F.col("n")).otherwise(F.lit(0)))

    return c.groupBy("IdPSX", F.col("hour").cast("date").alias("day")).agg(
        F.sum("n").alias("lines"), later_than(6).alias("late_6h"), later_than(24).alias("late_24h"),
        F.max((landed - epoch_seconds_of_ntz(F.col("first_start"))) / 3600.0).alias("max_delay_hours"))


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per session file: span of start times it carries and how long after them it landed."""
    tables = SessionTables(spark, folder)
    per_file = detection.cleaned(tables).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("TurnOn").alias("first_start"), F.max("TurnOn").alias("last_start")
    )
    out = with_landing(tables, per_file)
    lag = (F.unix_seconds(F.col("landed_at")).cast("double") - epoch_seconds_of_ntz(F.col("last_start"))) / 3600.0
    return out.select("file_name", "landed_at", "lines", "first_start", "last_start", lag.alias("lag_hours"))

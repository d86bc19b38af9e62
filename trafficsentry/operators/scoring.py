"""Flag upload-heavy hourly groups and count streaks of flagged consecutive rows.

A subscriber's rows are ordered by (hour, IdSession, IdPSX). A row's streak is
0 when it is not flagged; otherwise the previous row's streak + 1 when the
previous row lies exactly one hour earlier, else 1. A second row in the same
hour is 0 hours after the previous one, so it always restarts the count.

That last rule means only the first row of each (subscriber, hour) can extend a
streak. The streaks are therefore computed on a per-(subscriber, hour) summary
- row count, first and last row's flag - whose size per subscriber is bounded
by the number of hours it was active, and joined back to the groups. No window
ever holds all rows of one subscriber, so a gateway subscriber carrying a large
share of all traffic does not end up in a single task; the summary itself is a
partial-then-final aggregate and the join back is an equi-join that adaptive
execution can split when one (subscriber, hour) is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsentry import DEFAULT_MIN_STREAK, DEFAULT_THRESHOLD
from trafficsentry.functions import hour_number, safe_ratio
from trafficsentry.session import materialize

SCORED_COLUMNS = [
    "IdSession", "IdSubscriber", "hour", "IdPSX", "TurnOn", "Traffic", "UpTx", "DownTx",
    "up_down_ratio", "Hacked", "hour_diff", "streak", "Hacked_long",
]


# What scoring some hours of a subscriber later needs to know of the others; the first row of each hour has them.
HOUR_COLUMNS = ["next_streak", "flagged_groups", "flagged_traffic"]

# More than any streak has hours.
_BASES = 1 << 24


def with_up_down_ratio(df: DataFrame) -> DataFrame:
    """up_down_ratio = UpTx / DownTx of the group's sums; a zero DownTx counts as 1."""
    return df.withColumn("up_down_ratio", safe_ratio(F.col("UpTx"), F.col("DownTx")))


def _above(ratio: Column, threshold: float) -> Column:
    return ~F.isnan(ratio) & (ratio > F.lit(float(threshold)))


def flag_anomalies(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hacked = up_down_ratio strictly above threshold (a NaN ratio is not flagged)."""
    return df.withColumn("Hacked", _above(F.col("up_down_ratio"), threshold))


def is_anomalous(up: Column, down: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The flag of a group with these byte sums, as flag_anomalies gives it."""
    return _above(safe_ratio(up, down), threshold)


def hour_streaks(flagged: DataFrame, earlier: DataFrame | None = None, **sums: Column) -> DataFrame:
    """Per (IdSubscriber, hour): the first row's key, its hour gap and its streak, and the named aggregates of the hour's rows.

    next_streak is the streak that the first row of the following hour has if it is flagged. earlier holds it for hours
    that were scored before and whose rows are not in flagged (IdSubscriber, hour, next_streak): streaks go on from them.
    """
    summary = flagged.groupBy("IdSubscriber", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("IdSession", "IdPSX", "Hacked")).alias("first"),
        F.max(F.struct("IdSession", "IdPSX", "Hacked")).alias("last"),
        *[total.alias(name) for name, total in sums.items()],
    )
    if earlier is not None:
        summary = summary.unionByName(earlier.select("IdSubscriber", "hour", F.col("next_streak").alias("known")), allowMissingColumns=True)
    else:
        summary = summary.withColumn("known", F.lit(None).cast("bigint"))
    w = Window.partitionBy("IdSubscriber").orderBy("hour")
    hn = hour_number(F.col("hour"))
    step1 = summary.select(
        "IdSubscriber", "hour", "n", "first", F.col("last.Hacked").alias("last_hacked"), "known", *sums,
        F.coalesce(hn - F.lag(hn).over(w), F.lit(1)).cast("bigint").alias("gap"),
        F.lag("n").over(w).alias("prev_n"),
        F.lag("first.Hacked").over(w).alias("prev_first_hacked"),
        F.lag("last.Hacked").over(w).alias("prev_last_hacked"),
        F.lag("known").over(w).alias("prev_known"),
        F.row_number().over(w).cast("bigint").alias("idx"),
    )
    first_hacked = F.col("first.Hacked")
    continues = (
        first_hacked & (F.col("gap") == 1) & (F.col("prev_n") == 1) & F.coalesce(F.col("prev_first_hacked"), F.lit(False))
    )
    base = (
        F.when(~first_hacked, F.lit(0))
        .when((F.col("gap") == 1) & F.col("prev_known").isNotNull(), F.col("prev_known"))
        .when((F.col("gap") != 1) | F.col("prev_n").isNull() | (F.col("prev_n") == 1), F.lit(1))
        .when(F.col("prev_last_hacked"), F.lit(2))
        .otherwise(F.lit(1))
    )
    # A run of hours that extend each other starts at the last row that does not;
    # encode (index, base value) of that row so one running max recovers both.
    marker = F.when(~continues, F.col("idx") * _BASES + base)
    step2 = step1.withColumn("start", F.max(marker).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    streak = (F.col("start") % _BASES + F.col("idx") - F.floor(F.col("start") / _BASES)).cast("bigint")
    following = F.when(F.col("n") == 1, streak + 1).when(F.col("last_hacked"), F.lit(2)).otherwise(F.lit(1))
    return step2.where(F.col("known").isNull()).select(
        "IdSubscriber", "hour",
        F.col("first.IdSession").alias("first_session"),
        F.col("first.IdPSX").alias("first_psx"),
        "gap",
        streak.alias("first_streak"),
        following.cast("bigint").alias("next_streak"),
        *sums,
    )


def longest_streaks(flagged: DataFrame) -> DataFrame:
    """Per subscriber: groups, flagged_groups, max_streak and traffic.

    Within an hour only the first row's streak can exceed 1, so the per-hour summary holds the longest one and the
    groups are aggregated once, without joining streaks back to them.
    """
    hours = hour_streaks(
        flagged, groups=F.count(F.lit(1)), flagged_groups=F.count_if("Hacked"), traffic=F.sum("Traffic"))
    longest = F.greatest("first_streak", (F.col("flagged_groups") > 0).cast("bigint"))
    return hours.groupBy("IdSubscriber").agg(
        F.sum("groups").alias("groups"), F.sum("flagged_groups").alias("flagged_groups"),
        F.max(longest).alias("max_streak"), F.sum("traffic").alias("traffic"))


def with_streaks(flagged: DataFrame, cut_lineage: bool = True, earlier: DataFrame | None = None) -> DataFrame:
    """Add hour_diff and streak to flagged hourly groups, and HOUR_COLUMNS if earlier hours are given (see hour_streaks).

    The groups feed both the per-hour summary and the join back; with
    materialize they are first written as a table in the shared checkpoint
    folder, so the
    lines behind them are read, parsed and shuffled once.
    """
    if cut_lineage:
        flagged = materialize(flagged, "scored-groups")
    sums = {} if earlier is None else {
        "flagged_groups": F.count_if("Hacked"), "flagged_traffic": F.sum(F.when(F.col("Hacked"), F.col("Traffic"))),
        "hour_start": F.min("TurnOn")}
    hs = hour_streaks(flagged, earlier, **sums)
    joined = flagged.join(hs, ["IdSubscriber", "hour"], "inner")
    is_first = (F.col("IdSession") == F.col("first_session")) & (F.col("IdPSX") == F.col("first_psx"))
    if earlier is not None:
        # Always true. As summary and join then read the same columns of the groups, Spark shuffles these once for both.
        is_first &= F.col("TurnOn") >= F.col("hour_start")
    return (
        joined.withColumn("hour_diff", F.when(is_first, F.col("gap")).otherwise(F.lit(0)).cast("bigint"))
        .withColumn("streak", F.when(is_first, F.col("first_streak")).otherwise(F.col("Hacked").cast("bigint")))
        .withColumns({} if earlier is None else {name: F.when(is_first, F.col(name)) for name in HOUR_COLUMNS})
        .drop("first_session", "first_psx", "gap", "first_streak", "hour_start", *([] if earlier is not None else ["next_streak"]))
    )


def flag_sustained(df: DataFrame, min_streak: int = DEFAULT_MIN_STREAK) -> DataFrame:
    """Hacked_long = Hacked and streak >= min_streak."""
    return df.withColumn("Hacked_long", F.col("Hacked") & (F.col("streak") >= F.lit(int(min_streak))))


def score_sessions(rollup: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   min_streak: int = DEFAULT_MIN_STREAK, earlier: DataFrame | None = None) -> DataFrame:
    """The scored hourly table: ratio, flag, hour gap, streak and sustained flag per group.

    With earlier, rollup holds all groups of some hours only, partitioned by subscriber and hour; streaks go on from the
    earlier hours (see hour_streaks), and HOUR_COLUMNS are added.
    """
    flagged = flag_anomalies(with_up_down_ratio(rollup), threshold)
    return flag_sustained(with_streaks(flagged, earlier is None, earlier), min_streak).select(
        *SCORED_COLUMNS, *([] if earlier is None else HOUR_COLUMNS))


def sustained_groups(rollup: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     min_streak: int = DEFAULT_MIN_STREAK) -> DataFrame:
    """Groups with Hacked_long, computing streaks only when they can matter.

    Every flagged row has a streak of at least 1, so with min_streak <= 1 the
    sustained flag equals the plain flag and no streak is needed.
    """
    flagged = flag_anomalies(with_up_down_ratio(rollup), threshold)
    if min_streak <= 1:
        return flagged.where("Hacked").withColumn("Hacked_long", F.lit(True))
    return flag_sustained(with_streaks(flagged), min_streak).where("Hacked_long")

"""When a subscriber's traffic turned upload-heavy and when it turned back.

A running score decides (a cumulative-sum test): while a subscriber counts as normal, a
heavy hour adds one and a light hour takes one off, never below 0; at CHANGE_SCORE the
subscriber counts as compromised, the score starts again at 0, and the hours count the other way
round. A single clean or silent hour therefore doesn't end an incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_SCORE = 3
STATES = ("normal", "compromised")


def state_changes(series: DataFrame, threshold: float) -> DataFrame:
    """Each change (IdSubscriber, change_hour, detected_hour, state) over rows IdSubscriber, hour, ratio.

    A subscriber has a row an hour at most, so its hours are folded as one sorted array.
    """
    heavy = F.coalesce(~F.isnan("ratio") & (F.col("ratio") > threshold), F.lit(False))
    hours = series.groupBy("IdSubscriber").agg(F.sort_array(F.collect_list(F.struct("hour", heavy.alias("heavy")))).alias("hours"))
    start = F.expr(
        "named_struct('compromised', false, 'score', 0, 'since', cast(null as timestamp_ntz),"
        " 'changes', cast(array() as array<struct<change_hour: timestamp_ntz, detected_hour: timestamp_ntz, compromised: boolean>>))")

    def step(state: F.Column, row: F.Column) -> F.Column:
        against = row["heavy"] != state["compromised"]
        score = F.when(against, state["score"] + 1).otherwise(F.greatest(state["score"] - 1, F.lit(0)))
        since = F.when(against & (state["score"] == 0), row["hour"]).otherwise(state["since"])
        change = F.struct(since.alias("change_hour"), row["hour"].alias("detected_hour"), (~state["compromised"]).alias("compromised"))
        changed = score == CHANGE_SCORE
        return F.struct(
            (state["compromised"] != changed).alias("compromised"), F.when(changed, F.lit(0)).otherwise(score).alias("score"), since.alias("since"),
            F.when(changed, F.array_append(state["changes"], change)).otherwise(state["changes"]).alias("changes"))

    changes = hours.select("IdSubscriber", F.explode(F.aggregate("hours", start, step)["changes"]).alias("change"))
    state = F.when(F.col("change.compromised"), STATES[1]).otherwise(STATES[0])
    return changes.select("IdSubscriber", "change.change_hour", "change.detected_hour", state.alias("state"))


def turning_points(series: DataFrame, threshold: float) -> DataFrame:
    """Each change with the hours and bytes from it to the subscriber's next change.

    series has a row per subscriber and active hour: IdSubscriber, hour, ratio, UpTx, DownTx.
    """
    changes = state_changes(series, threshold)
    marked = series.join(changes.withColumn("hour", F.col("change_hour")), ["IdSubscriber", "hour"], "left")
    so_far = Window.partitionBy("IdSubscriber").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.struct("change_hour", "detected_hour", "state")
    spans = marked.withColumn("change", F.last(F.when(F.col("state").isNotNull(), change), ignorenulls=True).over(so_far))
    return (
        spans.where("change IS NOT NULL").groupBy("IdSubscriber", "change")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx"))
        .select("IdSubscriber", "change.change_hour", "change.detected_hour", "change.state", "hours", "UpTx", "DownTx"))

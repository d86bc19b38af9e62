"""Streaming jobs: hourly rollup, lateness split, switch load, de-duplication and rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficsentry import DEFAULT_MIN_STREAK, DEFAULT_THRESHOLD
from trafficsentry.functions import hour_number, truncate_to_hour
from trafficsentry.operators import clean, enrich, lateness, rollup, scoring
from trafficsentry.operators.rollup import GROUP_KEYS
from trafficsentry.session import materialize
from trafficsentry.sources.tables import SwitchCatalog
from trafficsentry.streaming.log_tables import latest_per_key, latest_rows, matching_rows, merge_batches, read_log, write_batch

LINE_SCHEMA = (
    "file_name string, IdSession bigint, IdSubscriber bigint, StartSession string, "
    "UpTx string, DownTx string, landed_at timestamp"
)
HOUR_SCHEMA = ("IdSubscriber bigint, hour timestamp_ntz, batch bigint, next_streak bigint, flagged_groups bigint, "
               "flagged_traffic double, rescored boolean")
LINE_COLUMNS = ["file_name", "IdSession", "IdSubscriber", "StartSession", "UpTx", "DownTx"]


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Session lines as a stream: the folder's Parquet files, oldest first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream: DataFrame, checkpoint: str, handler, every: str | None = None):
    """Run handler on each micro-batch.

    Without every, the job processes what has landed and stops (a scheduled
    run); with every (e.g. '5 minutes') it keeps running and the started query
    is returned for the caller to stop.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def _clean_batch(batch: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    return clean.clean_session_records(batch.select(*LINE_COLUMNS), catalog)


def _merged_sums(log: DataFrame) -> DataFrame:
    """Partial rollups of several batches as one, which counts as the last of them."""
    last = log.agg(F.max("batch")).first()[0]
    return rollup.merge_rollups(log.drop("batch")).withColumn("batch", F.lit(last).cast("bigint"))


def _write_sums(spark: SparkSession, sums: DataFrame, table: str, batch_id: int) -> None:
    write_batch(sums, table, batch_id)
    merge_batches(spark, table, batch_id, _merged_sums)


def run_hourly_rollup(spark: SparkSession, landing: str, catalog: SwitchCatalog, out: str, checkpoint: str,
                      files_per_batch: int = 8, every: str | None = None):
    """Keep <out>/rollup current: each batch adds its partial sums per group.

    No line is dropped for lateness; a late line simply adds to its group.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_sums(spark, rollup.hourly_rollup(_clean_batch(batch, catalog)), f"{out}/rollup", batch_id)

    return _run(line_stream(spark, landing, files_per_batch), checkpoint, handle, every)


def read_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly rollup: all batches' partial sums merged per group."""
    log = read_log(spark, f"{out}/rollup")
    if log is None:
        return spark.createDataFrame([], rollup_schema())
    return rollup.merge_rollups(log.drop("batch"))


def rollup_schema() -> str:
    return ("IdSession bigint, IdSubscriber bigint, hour timestamp_ntz, IdPSX int, TurnOn timestamp_ntz, "
            "Traffic double, UpTx double, DownTx double")


def run_rollup_with_lateness(spark: SparkSession, landing: str, catalog: SwitchCatalog, out: str, checkpoint: str,
                             lateness_hours: int = lateness.DEFAULT_LATENESS_HOURS, files_per_batch: int = 8,
                             every: str | None = None):
    """As run_hourly_rollup, counting only lines that land within the lateness limit.

    Lines past the limit go to <out>/too_late with their raw values.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with_landing = clean.clean_session_records(batch, catalog, keep_raw=True, carry=("landed_at",))
        counted = lateness.on_time(F.col("landed_at"), F.col("TurnOn"), lateness_hours)
        _write_sums(spark, rollup.hourly_rollup(with_landing, counted), f"{out}/rollup", batch_id)
        _, too_late = lateness.split_on_time(rollup.keep_attributable(with_landing), lateness_hours)
        write_batch(
            too_late.select(*[c for c in LINE_COLUMNS if c not in ("UpTx", "DownTx")],
                            F.col("RawUpTx").alias("UpTx"), F.col("RawDownTx").alias("DownTx"), "landed_at"),
            f"{out}/too_late", batch_id,
        )

    return _run(line_stream(spark, landing, files_per_batch), checkpoint, handle, every)


def run_switch_load(spark: SparkSession, landing: str, catalog: SwitchCatalog, out: str, checkpoint: str,
                    files_per_batch: int = 8, every: str | None = None):
    """Keep switch load per hour current: additive counts plus the distinct
    session and subscriber ids seen per (switch, hour), so late lines update
    their hour and distinct counts stay exact."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _clean_batch(batch, catalog).where(F.col("IdPSX").isNotNull() & F.col("TurnOn").isNotNull())
        lines = lines.withColumn("hour", truncate_to_hour(F.col("TurnOn")))
        write_batch(
            lines.groupBy("IdPSX", "hour").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx")
            ),
            f"{out}/load", batch_id,
        )
        write_batch(lines.select("IdPSX", "hour", "IdSession").where(F.col("IdSession").isNotNull()).distinct(),
                    f"{out}/sessions", batch_id)
        write_batch(lines.select("IdPSX", "hour", "IdSubscriber").where(F.col("IdSubscriber").isNotNull()).distinct(),
                    f"{out}/subscribers", batch_id)

    return _run(line_stream(spark, landing, files_per_batch), checkpoint, handle, every)


def read_switch_load(spark: SparkSession, out: str) -> DataFrame:
    load = read_log(spark, f"{out}/load")
    if load is None:
        return spark.createDataFrame([], "IdPSX int, hour timestamp_ntz, lines bigint, sessions bigint, "
                                         "subscribers bigint, UpTx double, DownTx double")
    totals = load.groupBy("IdPSX", "hour").agg(
        F.sum("lines").alias("lines"), F.sum("UpTx").alias("UpTx"), F.sum("DownTx").alias("DownTx")
    )
    sessions = read_log(spark, f"{out}/sessions").groupBy("IdPSX", "hour").agg(
        F.count_distinct("IdSession").alias("sessions"))
    subscribers = read_log(spark, f"{out}/subscribers").groupBy("IdPSX", "hour").agg(
        F.count_distinct("IdSubscriber").alias("subscribers"))
    return (
        totals.join(sessions, ["IdPSX", "hour"], "left").join(subscribers, ["IdPSX", "hour"], "left")
        .select("IdPSX", "hour", "lines",
                F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"),
                "UpTx", "DownTx")
    )


def run_distinct_lines(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_batch: int = 8, every: str | None = None):
    """Pass each distinct line on once, however late it lands or is delivered again.

    Equal lines name the same file, so a batch is compared only with the stored
    lines of the files it names again, which are none as a rule. The stored lines
    are the memory of what was seen: nothing expires, and a restart goes on from them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS).distinct()
        # A repeated batch must not meet its own first attempt.
        earlier = read_log(spark, f"{out}/lines", before=batch_id)
        if earlier is not None:
            # Written first: knowing how few names there are, Spark need not shuffle the stored lines to find theirs.
            names = lambda rows: rows.select("file_name").distinct()
            again = materialize(names(earlier).join(names(batch), "file_name", "left_semi"), "files-named-again")
            if not again.isEmpty():
                lines = lines.subtract(earlier.join(again, "file_name", "left_semi").select(*LINE_COLUMNS))
        write_batch(lines, f"{out}/lines", batch_id)

    return _run(line_stream(spark, landing, files_per_batch), checkpoint, handle, every)


def read_distinct_lines(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, f"{out}/lines")
    return spark.createDataFrame([], ", ".join(LINE_SCHEMA.split(", ")[:6])) if log is None else log.select(*LINE_COLUMNS)


def _hours_around(stored: DataFrame, groups: DataFrame) -> DataFrame:
    """Stored hours that new groups have a bearing on, with the batch that scored them last and what scoring needs of them.

    rescored marks those to score again: hours with new groups, the next active hour of each, whose gap may differ, and
    the hours that carry its streak on. The others come before a rescored hour or hold flagged groups of the same day.
    """
    known = stored.where("next_streak is not null").select("IdSubscriber", "hour", "batch", *scoring.HOUR_COLUMNS, F.lit(False).alias("new"))
    new = groups.select("IdSubscriber", "hour", F.lit(True).alias("new"))
    hours = (
        known.unionByName(new, allowMissingColumns=True).repartition("IdSubscriber").groupBy("IdSubscriber", "hour")
        .agg(F.max(F.struct("batch", *scoring.HOUR_COLUMNS)).alias("state"), F.max("new").alias("new"))
        .select("IdSubscriber", "hour", "state.*", "new")
    )
    timeline = Window.partitionBy("IdSubscriber").orderBy("hour")
    number = hour_number(F.col("hour"))
    goes_on = F.lag("new").over(timeline) | ((number - F.lag(number).over(timeline) == 1) & (F.lag("next_streak").over(timeline) > 1))
    hours = hours.withColumn("last_new", F.max(F.when(F.col("new"), number)).over(timeline)).withColumn(
        "last_break", F.when(~F.coalesce(goes_on, F.lit(False)), number)).withColumn("last_break", F.max("last_break").over(timeline))
    hours = hours.withColumn("rescored", F.coalesce(F.col("last_new") >= F.col("last_break"), F.lit(False)))
    same_day = Window.partitionBy("IdSubscriber", F.col("hour").cast("date"))
    return (
        hours.withColumn("before", F.lead("rescored").over(timeline)).withColumn("day_rescored", F.max("rescored").over(same_day))
        .where(F.col("batch").isNotNull() & (F.col("rescored") | F.col("before") | (F.col("day_rescored") & (F.col("flagged_groups") > 0))))
        .select("IdSubscriber", "hour", "batch", *scoring.HOUR_COLUMNS, "rescored")
    )


def run_rescoring(spark: SparkSession, landing: str, catalog: SwitchCatalog, out: str, checkpoint: str,
                  directory: DataFrame | None = None, threshold: float = DEFAULT_THRESHOLD,
                  min_streak: int = DEFAULT_MIN_STREAK, files_per_batch: int = 8, every: str | None = None):
    """Keep the scored table, daily alerts and (with a directory) the report current.

    Each batch adds its partial sums to <out>/rollup, then rescores the hours of
    a subscriber that it touched and those whose gap or streak depends on them -
    a late line can change a ratio and every later streak - and writes all rows
    of these hours to <out>/scored. Alerts per (subscriber, day) of the rescored
    hours go to <out>/alerts, with a marker row when a day no longer has any;
    report rows of the rescored hours go to <out>/report.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_sums(spark, rollup.hourly_rollup(_clean_batch(batch, catalog)), f"{out}/rollup", batch_id)
        groups = read_log(spark, f"{out}/rollup").where(F.col("batch") == batch_id).select(*rollup.ROLLUP_COLUMNS)
        # A repeated batch must not meet its own first attempt.
        stored = read_log(spark, f"{out}/scored", before=batch_id)
        if stored is None:
            around = spark.createDataFrame([], HOUR_SCHEMA)
        else:
            around = materialize(_hours_around(stored, groups), "hours-around")
            scored_last = ["IdSubscriber", "hour", "batch"]
            # Narrow and written first: knowing how few these hours are, Spark may broadcast them.
            keys = materialize(around.where("rescored").select(*scored_last), "hours-to-rescore")
            again = matching_rows(stored.select(*rollup.ROLLUP_COLUMNS, "batch"), keys, scored_last)
            groups = groups.unionByName(again.select(*rollup.ROLLUP_COLUMNS))
        # No group lacks these. Said here, it holds for both uses of the groups in scoring, so that they are shuffled once.
        groups = groups.where("IdSubscriber is not null and hour is not null")
        groups = rollup.merge_rollups(groups.repartition("IdSubscriber", "hour"))
        others = around.where("not rescored")
        write_batch(scoring.score_sessions(groups, threshold, min_streak, others), f"{out}/scored", batch_id)
        merge_batches(spark, f"{out}/scored", batch_id, lambda log: latest_rows(log, ["IdSubscriber", "hour"]))
        scored = read_log(spark, f"{out}/scored").where(F.col("batch") == batch_id).drop("batch")
        hours = scored.where("next_streak is not null").withColumn("rescored", F.lit(True))
        columns = ["IdSubscriber", "hour", "flagged_groups", "flagged_traffic", "rescored"]
        alerts = (
            hours.select(*columns).unionByName(others.select(*columns))
            .groupBy("IdSubscriber", F.col("hour").cast("date").alias("day"))
            .agg(
                F.min(F.when(F.col("flagged_groups") > 0, F.col("hour"))).alias("first_hour"),
                F.sum("flagged_groups").alias("flagged_groups"),
                F.sum("flagged_traffic").alias("flagged_traffic"),
                F.max("rescored").alias("rescored"),
            )
            .where("rescored").drop("rescored")
        )
        write_batch(alerts, f"{out}/alerts", batch_id)
        if directory is not None:
            report = enrich.attach_report(scored.where("Hacked_long"), directory, keep=["IdSubscriber", "hour", "IdSession", "IdPSX"])
            write_batch(report, f"{out}/report", batch_id)

    return _run(line_stream(spark, landing, files_per_batch), checkpoint, handle, every)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """The current scored table: the rows of each subscriber's hours from their latest rescoring."""
    log = read_log(spark, f"{out}/scored")
    latest = F.max("batch").over(Window.partitionBy("IdSubscriber", "hour"))
    return log.withColumn("latest", latest).where("batch = latest").select(*scoring.SCORED_COLUMNS)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Current alerts: one row per subscriber and day with a flagged group."""
    log = read_log(spark, f"{out}/alerts")
    current = latest_per_key(log, ["IdSubscriber", "day"])
    return current.where(F.col("flagged_groups") > 0).select(
        "IdSubscriber", "day", "first_hour", "flagged_groups", "flagged_traffic"
    )


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The current report: report rows of the latest rescoring of each subscriber's hours."""
    hours = read_log(spark, f"{out}/scored").where("next_streak is not null")
    current = latest_per_key(read_log(spark, f"{out}/report"), ["IdSubscriber", "hour"], hours)
    return current.select(*enrich.REPORT_COLUMNS)


def read_late_lines(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, f"{out}/too_late")
    return log.drop("batch") if log is not None else None

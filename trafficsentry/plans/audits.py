"""Data-quality audits of the session logs and customer tables.

Each explains rows that the report multiplies, drops or cannot attribute:
repeated or conflicting dimension rows, unknown subscribers and plans, junk
byte values, unparseable start times and sessions split across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.functions import hour_number, is_decimal_text
from trafficsentry.operators import clean, enrich, rollup, scoring
from trafficsentry.plans import detection
from trafficsentry.plans.landing import client_types_of
from trafficsentry.sources.tables import SessionTables


def client_types(spark: SparkSession, folder: str) -> DataFrame:
    """Clients tagged 'P' (individuals) or 'C' (companies)."""
    return client_types_of(SessionTables(spark, folder))


def subscriber_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber link with its client's tariff plan."""
    tables = SessionTables(spark, folder)
    return enrich.subscriber_directory(tables.subscribers(), tables.accounts())


def duplicate_subscriber_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber ids linked to more than one distinct client."""
    subs = SessionTables(spark, folder).subscribers()
    return (
        subs.where(F.col("IdOnPSX").isNotNull())
        .groupBy("IdOnPSX")
        .agg(F.count_distinct("IdClient").alias("clients"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("clients") > 1)
    )


def conflicting_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids with more than one accounts row, and how many plans they carry."""
    acc = SessionTables(spark, folder).accounts()
    return (
        acc.groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("IdPlan").alias("plans"),
            F.bool_or(F.col("IdPlan").isNull()).alias("has_null_plan"),
        )
        .where(F.col("rows") > 1)
    )


def unknown_plan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose plan is null or missing from the plan table."""
    tables = SessionTables(spark, folder)
    plan_ids = tables.plans().select(F.col("Id").cast("int").alias("_plan"))
    acc = tables.accounts().select("Id", F.col("IdPlan").cast("int").alias("IdPlan"))
    return acc.join(plan_ids, acc["IdPlan"] == plan_ids["_plan"], "left_anti").select(
        "Id", "IdPlan", F.when(F.col("IdPlan").isNull(), "no_plan").otherwise("unknown_plan").alias("problem")
    )


def client_type_status(spark: SparkSession, folder: str) -> DataFrame:
    """For each client: typed as person, company, both or neither."""
    tables = SessionTables(spark, folder)
    ids = tables.accounts().select("Id").distinct()
    ind, comp = tables.individuals(), tables.companies()
    out = ids
    for frame, flag in ((ind, "in_individuals"), (comp, "in_companies")):
        if frame is None:
            out = out.withColumn(flag, F.lit(False))
            continue
        tagged = enrich.party_ids(frame).where(F.col("UID").isNotNull()).distinct().select(
            F.col("UID").alias("Id"), F.lit(True).alias(flag)
        )
        out = out.join(tagged, "Id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    status = (
        F.when(F.col("in_individuals") & F.col("in_companies"), "both")
        .when(F.col("in_individuals"), "P")
        .when(F.col("in_companies"), "C")
        .otherwise("none")
    )
    return out.select("Id", "in_individuals", "in_companies", status.alias("status"))


def exact_repeat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Session lines that occur more than once, with their number of copies."""
    recs = SessionTables(spark, folder).session_records()
    cols = ["file_name", "IdSession", "IdSubscriber", "StartSession", "UpTx", "DownTx"]
    return recs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def orphan_session_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber ids with traffic that the subscriber table does not know."""
    tables = SessionTables(spark, folder)
    known = tables.subscribers().select(F.col("IdOnPSX").alias("IdSubscriber")).where(F.col("IdSubscriber").isNotNull())
    lines = detection.cleaned(tables).where(F.col("IdSubscriber").isNotNull())
    totals = lines.groupBy("IdSubscriber").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Traffic").alias("traffic"), F.min("TurnOn").alias("first_start"))
    return totals.join(known, "IdSubscriber", "left_anti")


def byte_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per switch code: junk byte texts, zero downloads and negative values."""
    tables = SessionTables(spark, folder)
    c = clean.clean_session_records(tables.session_records(), tables.catalog, keep_raw=True)
    return c.groupBy("psx_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_decimal_text(F.col("RawUpTx"))).alias("up_junk"),
        F.count_if(~is_decimal_text(F.col("RawDownTx"))).alias("down_junk"),
        F.count_if(F.col("DownTx") == 0).alias("down_zero"),
        F.count_if((F.col("UpTx") < 0) | (F.col("DownTx") < 0)).alias("negative"),
    )


def start_time_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per known switch: start times that fail its declared format."""
    c = detection.cleaned(SessionTables(spark, folder)).where(F.col("IdPSX").isNotNull())
    return (
        c.groupBy("IdPSX")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("TurnOn").isNull()).alias("failed"))
        .withColumn("failed_share", F.col("failed") / F.col("lines"))
    )


def session_split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions spread over several files, hours, subscribers or switches."""
    c = detection.cleaned(SessionTables(spark, folder)).where(F.col("IdSession").isNotNull())
    # Each line gives one short row for each thing that is counted; equal ones collapse before the shuffle. Two hashes stand
    # for a file's name, so that no row carries texts.
    one = lambda what, value, more: F.struct(F.lit(what).alias("what"), value.cast("bigint").alias("value"), more.alias("more"))
    name, none = F.col("file_name"), F.lit(0).cast("bigint")
    values = c.select("IdSession", F.inline(F.array(
        one(0, F.when(name.isNotNull(), F.xxhash64(name)), F.xxhash64(F.lit("second"), name)),
        one(1, hour_number(F.col("TurnOn")), none), one(2, F.col("IdSubscriber"), none), one(3, F.col("IdPSX"), none))))
    distinct = values.groupBy("IdSession", "what", "value", "more").agg(F.count(F.lit(1)).alias("n"))
    number = lambda what: F.count_if((F.col("what") == what) & F.col("value").isNotNull())
    agg = distinct.groupBy("IdSession").agg(
        F.sum(F.when(F.col("what") == 0, F.col("n"))).alias("lines"),
        number(0).alias("files"), number(1).alias("hours"), number(2).alias("subscribers"), number(3).alias("switches"))
    return agg.where(
        (F.col("files") > 1) | (F.col("hours") > 1) | (F.col("subscribers") > 1) | (F.col("switches") > 1)
    ).select("IdSession", "lines", "files", "hours", "subscribers", "switches")


def byte_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per switch code: bytes read versus bytes that reach the hourly rollup."""
    c = detection.cleaned(SessionTables(spark, folder))
    kept = (
        F.col("IdSession").isNotNull() & F.col("IdSubscriber").isNotNull()
        & F.col("TurnOn").isNotNull() & F.col("IdPSX").isNotNull()
    )
    return (
        c.groupBy("psx_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Traffic").alias("traffic_in"),
            F.count_if(kept).alias("lines_kept"),
            F.sum(F.when(kept, F.col("Traffic")).otherwise(F.lit(0.0))).alias("traffic_kept"),
            # traffic_in - traffic_kept, summed over the dropped lines directly: the
            # difference of two large sums would lose the small part to rounding.
            F.sum(F.when(kept, F.lit(0.0)).otherwise(F.col("Traffic"))).alias("traffic_dropped"),
        )
    )


def cross_switch_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with hourly groups on more than one switch, and their main switch."""
    hourly = detection.hourly(SessionTables(spark, folder))
    per_switch = hourly.groupBy("IdSubscriber", "IdPSX").agg(
        F.count(F.lit(1)).alias("g"), F.sum("Traffic").alias("t")
    )
    return (
        per_switch.groupBy("IdSubscriber")
        .agg(
            F.count(F.lit(1)).alias("switches"),
            F.sum("g").alias("groups"),
            F.max_by("IdPSX", F.struct(F.col("t"), (-F.col("IdPSX")).alias("neg"))).alias("main_psx"),
        )
        .where(F.col("switches") > 1)
    )


def unresolved_report_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged hourly groups that produce no report row, with the missing link."""
    tables = SessionTables(spark, folder)
    groups = scoring.sustained_groups(detection.hourly(tables))
    links = enrich.subscriber_links(tables.subscribers()).where(
        F.col("IdSubscriber").isNotNull() & F.col("UID").isNotNull()
    )
    acc = enrich.client_plans(tables.accounts()).withColumn("_acc", F.lit(True))
    status = (
        links.join(acc, "UID", "left")
        .groupBy("IdSubscriber")
        .agg(F.bool_or(F.coalesce(F.col("_acc"), F.lit(False))).alias("has_account"),
             F.bool_or(F.col("IdPlan").isNotNull()).alias("has_plan"))
    )
    reason = (
        F.when(F.col("has_account").isNull(), "no_subscriber")
        .when(~F.col("has_account"), "no_account")
        .otherwise("no_plan")
    )
    return (
        groups.join(status, "IdSubscriber", "left")
        .where(F.col("has_plan").isNull() | ~F.col("has_plan"))
        .select("IdSession", "IdSubscriber", "hour", "IdPSX", "Traffic", reason.alias("reason"))
    )

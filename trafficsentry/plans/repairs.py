"""Find session data and customer links that the report loses, and what would mend them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.functions import switch_code, truncate_to_hour
from trafficsentry.operators import clean, coverage, dialects, enrich, id_repair, redelivery, rollup
from trafficsentry.plans import audits, detection
from trafficsentry.session import materialize
from trafficsentry.sources import landing
from trafficsentry.sources.tables import SessionTables, SwitchCatalog

RECORD_FIELDS = ["IdSession", "IdSubscriber", "StartSession", "UpTx", "DownTx"]


def lost_file_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """For raw session files whose name matches no switch, the catalog dialect that their lines follow."""
    tables = SessionTables(spark, folder)
    codes = tables.table("psx_attrs").select(F.col("PSX").alias("code"))
    lines = tables.table("session_lines").join(codes, switch_code(F.col("file_name")) == F.col("code"), "left_anti")
    return dialects.infer_dialects(lines, dialects.catalog_dialects(tables.table("psx_attrs")))


def switch_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of hours in which a switch delivered no usable session data."""
    tables = SessionTables(spark, folder)
    usable = rollup.keep_attributable(detection.cleaned(tables))
    active = materialize(usable.select("IdPSX", truncate_to_hour(F.col("TurnOn")).alias("hour")).distinct(), "active-hours")
    switches = tables.table("psx_attrs").select(F.col("Id").cast("int").alias("IdPSX")).where("IdPSX IS NOT NULL").distinct()
    return coverage.coverage_gaps(active, switches, "IdPSX")


def switch_catalog_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Switch codes that files name but the catalog lacks or lists twice, with their files and lines."""
    tables = SessionTables(spark, folder)
    count = lambda table, used: table.groupBy("file_name").agg(F.count_if(used).alias("lines"))
    lines = (
        count(tables.session_records(), F.lit(True)).union(count(tables.table("session_lines"), F.col("line_no") > 1))
        .union(landing.session_file_listing(tables.table("session_files"), tables.catalog).select("file_name", F.lit(0).cast("bigint"))))
    codes = (
        lines.groupBy("file_name").agg(F.sum("lines").alias("lines"))
        .groupBy(switch_code(F.col("file_name")).alias("psx_code")).agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
        .where("psx_code <> ''"))
    catalog = tables.table("psx_attrs").groupBy("PSX").agg(F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list(F.col("Id").cast("int"))).alias("ids"))
    problem = F.when(F.col("entries").isNull(), "missing").when(F.col("entries") > 1, "duplicate")
    return codes.join(catalog, F.col("psx_code") == F.col("PSX"), "left").withColumn("problem", problem).where("problem IS NOT NULL").select(
        "psx_code", "problem", F.coalesce("ids", F.array().cast("array<int>")).alias("catalog_ids"), "files", "lines")


def client_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The likely account for client ids that match none, with the flagged groups that the report loses through them."""
    tables = SessionTables(spark, folder)
    links = enrich.subscriber_links(tables.subscribers()).where("UID IS NOT NULL").distinct()
    known = tables.accounts().select(F.col("Id").alias("UID")).distinct()
    lost = links.join(known, "UID", "left_anti")
    groups = audits.unresolved_report_groups(spark, folder).groupBy("IdSubscriber").agg(F.count(F.lit(1)).alias("groups"))
    missed = lost.join(groups, "IdSubscriber").groupBy("UID").agg(F.sum("groups").alias("lost_groups"))
    nearest = id_repair.nearest_ids(lost.select("UID").distinct(), known, "UID")
    return nearest.join(missed, "UID", "left").select(
        F.col("UID").alias("IdClient"), "distance", "candidates", "likely_id", F.coalesce("lost_groups", F.lit(0)).cast("bigint").alias("lost_groups"))


def redelivered_files(records: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Session files that another file repeats or contains, with the traffic that counts twice because of them."""
    redundant = redelivery.redundant_files(records, RECORD_FIELDS)
    traffic = clean.clean_session_records(records.join(redundant, "file_name", "left_semi"), catalog).groupBy("file_name").agg(F.sum("Traffic").alias("traffic_twice"))
    return redundant.join(traffic, "file_name").select("file_name", "covered_by", "records", "same", "traffic_twice")

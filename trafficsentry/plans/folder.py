"""The report and the watchlist's charts straight from a landing folder.

The folder is read as a table of files (see sources.documents), from disk or from a
stored table with the same columns; customer data comes beside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry import DEFAULT_MIN_STREAK, DEFAULT_THRESHOLD
from trafficsentry.functions import switch_code
from trafficsentry.operators import catalog_check, clean, enrich, ordering, rollup, scoring
from trafficsentry.session import materialize
from trafficsentry.sources import documents, files, sinks
from trafficsentry.sources.tables import SessionTables, SwitchCatalog

CHART_COLUMNS = ["IdSubscriber", "seq", "hour", "IdSession", "IdPSX", "Traffic", "UpTx", "DownTx", "Hacked_long"]


@dataclass
class LandingFolder:
    """The files of one landing folder (file_name, content) and the customer tables."""

    files: DataFrame
    subscribers: DataFrame
    accounts: DataFrame
    individuals: DataFrame | None = None
    companies: DataFrame | None = None

    @classmethod
    def on_disk(cls, spark: SparkSession, folder: str) -> "LandingFolder":
        """A folder with psxattrs.csv, plan.json, subscribers.csv, client.parquet, session files and perhaps type tables."""
        base = folder.rstrip("/")
        return cls(
            documents.read_documents(spark, base), files.read_subscribers(spark, f"{base}/subscribers.csv"),
            files.read_clients(spark, f"{base}/client.parquet"), *files.read_client_types(spark, base))

    @classmethod
    def in_tables(cls, spark: SparkSession, folder: str) -> "LandingFolder":
        """A folder stored as the table landing_folder, beside the customer tables."""
        tables = SessionTables(spark, folder)
        return cls(tables.table("landing_folder"), tables.subscribers(), tables.accounts(), tables.individuals(), tables.companies())

    @cached_property
    def psx_attrs(self) -> DataFrame:
        # Written once, so that the planner knows how small it is.
        return materialize(documents.switch_catalog(self.files), "switch-catalog")

    @cached_property
    def catalog(self) -> SwitchCatalog:
        return SwitchCatalog.from_frame(self.psx_attrs)

    @cached_property
    def session_files(self) -> DataFrame:
        return documents.session_files(self.files, self.catalog)

    def rejected_files(self) -> DataFrame:
        return documents.rejected_files(self.session_files)

    def hourly(self, listed: DataFrame | None = None) -> DataFrame:
        """The hourly rollup of all accepted session files, or of the listed subscribers alone."""
        records = documents.session_records(self.session_files)
        if records.where("StartSession IS NOT NULL").isEmpty():
            raise FileNotFoundError("no file of the landing folder holds session data")
        if listed is not None:
            records = records.join(listed, "IdSubscriber", "left_semi")
        return rollup.hourly_rollup(clean.clean_session_records(records, self.catalog))

    def directory(self) -> DataFrame:
        types = enrich.client_types(self.individuals, self.companies)
        plans = materialize(documents.plans(self.files), "plans")
        return enrich.report_directory(self.subscribers, self.accounts, plans, types)


def folder_report(folder: LandingFolder, threshold: float = DEFAULT_THRESHOLD, min_streak: int = DEFAULT_MIN_STREAK) -> DataFrame:
    """The suspicious-activity report of a landing folder.

    Session files with a line of too many fields are skipped. A folder without a catalog,
    plans or session data is an error.
    """
    directory = folder.directory()
    return enrich.attach_report(scoring.sustained_groups(folder.hourly(), threshold, min_streak), directory)


def write_folder_report(spark: SparkSession, path: str, output: str, threshold: float = DEFAULT_THRESHOLD,
                        min_streak: int = DEFAULT_MIN_STREAK) -> None:
    """Write the report of a folder on disk as CSV, and its rejected files as a side table.

    Stops when a switch that session files refer to has an invalid catalog entry.
    """
    folder = LandingFolder.on_disk(spark, path)
    codes = folder.files.select(switch_code(F.col("file_name")).alias("psx_code"))
    catalog_check.assert_referenced_switches_valid(catalog_check.switch_catalog_check(folder.psx_attrs), codes)
    sinks.write_report_csv(folder_report(folder, threshold, min_streak), f"{output}/report")
    sinks.write_table(folder.rejected_files(), f"{output}/rejected_files")


def watchlist_charts(folder: LandingFolder, threshold: float = DEFAULT_THRESHOLD,
                     min_streak: int = DEFAULT_MIN_STREAK) -> tuple[DataFrame, DataFrame]:
    """(points, missing): the chart points of every subscriber on the folder's watchlist, and the listed ids without data.

    seq is a point's place in its subscriber's chart, by hour, session and switch.
    """
    listed = materialize(documents.watchlist(folder.files).select(F.col("Id").alias("IdSubscriber")), "watchlist")
    scored = scoring.score_sessions(folder.hourly(listed), threshold, min_streak)
    order = [F.col(name).asc() for name in ("hour", "IdSession", "IdPSX")]
    points = ordering.with_group_positions(scored, "IdSubscriber", order, "seq").select(*CHART_COLUMNS)
    return points, listed.join(points, "IdSubscriber", "left_anti")


def write_watchlist_charts(folder: LandingFolder, output: str, threshold: float = DEFAULT_THRESHOLD,
                           min_streak: int = DEFAULT_MIN_STREAK) -> None:
    """Write one chart data set per listed subscriber under output/charts, and the ids without data as output/missing.

    The files of a data set, in order of their names, hold its points in drawing order.
    """
    points, missing = watchlist_charts(folder, threshold, min_streak)
    ordered = points.repartitionByRange("IdSubscriber", "seq").sortWithinPartitions("IdSubscriber", "seq")
    ordered.write.mode("overwrite").partitionBy("IdSubscriber").parquet(f"{output}/charts")
    sinks.write_table(missing, f"{output}/missing")


def report_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The suspicious-activity report of the landing folder stored in the table landing_folder."""
    return folder_report(LandingFolder.in_tables(spark, folder))


def watchlist_chart_run(spark: SparkSession, folder: str) -> DataFrame:
    """Chart points, in drawing order, of every subscriber on the watchlist of the landing folder stored in landing_folder."""
    return watchlist_charts(LandingFolder.in_tables(spark, folder))[0]

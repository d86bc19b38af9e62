"""The tables a run reads, from a folder holding one Parquet table per name.

Session logs ('session_records' pre-split, 'session_lines' raw), the landing
folder listing ('session_files'), the switch catalog ('psx_attrs') and the
customer tables ('subscribers', 'accounts', 'plans', 'individuals',
'companies', 'watchlist').
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trafficsentry.functions.strptime import DEFAULT_DATE_FORMAT

DEFAULT_DELIMITER = ","


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_optional_parquet(spark: SparkSession, *paths: str) -> DataFrame | None:
    """The first of the given Parquet paths that exists, or None when none does."""
    for path in paths:
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
    return None


@dataclass
class SwitchCatalog:
    """The switch catalog, keyed by switch code, ready to join to session lines.

    table has one row per code: PSX, IdPSX, Delimiter, DateFormat. A code listed
    twice keeps its smallest Id (the catalog check reports such codes). Spark
    broadcasts the catalog if its size allows, and shuffles otherwise.
    formats and delimiters are the distinct values that lines can be read with,
    fallbacks included; only they are collected, as they become part of the plan.
    """

    table: DataFrame
    formats: list[str] = field(default_factory=list)
    delimiters: list[str] = field(default_factory=list)

    @classmethod
    def from_frame(cls, psx_attrs: DataFrame) -> "SwitchCatalog":
        entry = F.struct(F.col("Id").cast("int").alias("IdPSX"), "Delimiter", "DateFormat")
        by_code = (
            psx_attrs.where(F.col("PSX").isNotNull() & F.col("Id").isNotNull())
            .groupBy("PSX").agg(F.min(entry).alias("e")).select("PSX", "e.*")
        )
        used = psx_attrs.agg(F.collect_set("DateFormat").alias("formats"), F.collect_set("Delimiter").alias("delimiters")).first()
        return cls(by_code, sorted({*used.formats, DEFAULT_DATE_FORMAT}), sorted({*used.delimiters, DEFAULT_DELIMITER}))

    def resolve(self, df: DataFrame, code_col: str = "psx_code") -> DataFrame:
        """Add IdPSX, Delimiter and DateFormat by exact code; unmatched codes get a
        null IdPSX, the ',' delimiter and the '%d-%m-%Y %H:%M:%S' format."""
        cat = self.table.withColumnRenamed("PSX", "_code")
        joined = df.join(cat, df[code_col] == cat["_code"], "left")
        matched = F.col("_code").isNotNull()
        return (
            joined.withColumn("Delimiter", F.when(matched, F.col("Delimiter")).otherwise(F.lit(DEFAULT_DELIMITER)))
            .withColumn("DateFormat", F.when(matched, F.col("DateFormat")).otherwise(F.lit(DEFAULT_DATE_FORMAT)))
            .drop("_code")
        )


class SessionTables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._catalog: SwitchCatalog | None = None

    def table(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, name)

    @property
    def catalog(self) -> SwitchCatalog:
        if self._catalog is None:
            self._catalog = SwitchCatalog.from_frame(self.table("psx_attrs"))
        return self._catalog

    def session_records(self) -> DataFrame:
        return self.table("session_records")

    def subscribers(self) -> DataFrame:
        return self.table("subscribers")

    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def plans(self) -> DataFrame:
        return self.table("plans")

    def individuals(self) -> DataFrame | None:
        return read_optional_parquet(self.spark, f"{self.folder.rstrip('/')}/individuals.parquet")

    def companies(self) -> DataFrame | None:
        return read_optional_parquet(self.spark, f"{self.folder.rstrip('/')}/companies.parquet")

    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

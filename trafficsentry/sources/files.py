"""Readers for the customer data of a landing folder on disk.

Clients are in client.parquet, subscriber links in subscribers.csv, and the optional
client types in physical.parquet (or phisical.parquet) and company.parquet. The
folder's other files are read by sources.documents.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.sources.tables import read_optional_parquet


def read_clients(spark: SparkSession, path: str) -> DataFrame:
    """client.parquet: Id (client id) and IdPlan."""
    return spark.read.parquet(path)


def read_subscribers(spark: SparkSession, path: str) -> DataFrame:
    """subscribers.csv: IdClient (text), IdOnPSX (subscriber id) and, if the file has it, IdPlan."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    plan = [F.col("IdPlan").try_cast("int").alias("IdPlan")] if "IdPlan" in df.columns else []
    return df.select(F.col("IdClient"), F.col("IdOnPSX").try_cast("bigint").alias("IdOnPSX"), *plan)


def read_client_types(spark: SparkSession, folder: str) -> tuple[DataFrame | None, DataFrame | None]:
    """(individuals, companies) from their optional Parquet files; either may be None.

    A type table that is missing or cannot be read is logged, and the run goes on without it.
    """
    base = folder.rstrip("/")
    return _type_table(spark, f"{base}/physical.parquet", f"{base}/phisical.parquet"), _type_table(spark, f"{base}/company.parquet")


def _type_table(spark: SparkSession, *paths: str) -> DataFrame | None:
    log = logging.getLogger(__name__)
    try:
        found = read_optional_parquet(spark, *paths)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("a client type is left out, its table cannot be read: %s", error)
        return None
    if found is None:
        log.warning("a client type is left out, there is no %s", " or ".join(paths))
    return found

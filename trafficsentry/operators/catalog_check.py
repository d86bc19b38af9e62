"""Validation of the switch catalog before any session file is read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUPPORTED_DIRECTIVES = "dmYyHMS"


class InvalidCatalog(ValueError):
    """A switch that session files refer to has an unusable catalog entry."""


def _bad_delimiter() -> Column:
    return F.col("Delimiter").isNull() | (F.length("Delimiter") != 1)


def _bad_format() -> Column:
    directives = F.regexp_replace(F.col("DateFormat"), "%%", "")
    return (
        F.col("DateFormat").isNull()
        | ~directives.rlike(f"%[{SUPPORTED_DIRECTIVES}]")
        | directives.rlike(f"%([^{SUPPORTED_DIRECTIVES}]|$)")
    )


def has_valid_dialect() -> Column:
    """True for catalog rows whose delimiter and date format can be used."""
    return ~(_bad_delimiter() | _bad_format())


def switch_catalog_check(psx_attrs: DataFrame) -> DataFrame:
    """One row per catalog entry with the first problem found, in this order:
    null_code, duplicate_code, bad_delimiter, bad_format; valid when none."""
    code = F.col("PSX")
    dup = F.count(F.lit(1)).over(Window.partitionBy("PSX")) > 1
    problem = (
        F.when(code.isNull() | (F.trim(code) == ""), F.lit("null_code"))
        .when(dup, F.lit("duplicate_code"))
        .when(_bad_delimiter(), F.lit("bad_delimiter"))
        .when(_bad_format(), F.lit("bad_format"))
    )
    return psx_attrs.select(
        F.col("Id").cast("int").alias("Id"), "PSX", problem.alias("problem")
    ).withColumn("valid", F.col("problem").isNull())


def assert_referenced_switches_valid(check: DataFrame, codes: DataFrame, code_col: str = "psx_code") -> None:
    """Raise InvalidCatalog when an invalid entry's code occurs among codes."""
    used = codes.select(F.col(code_col).alias("PSX")).where(F.col("PSX").isNotNull()).distinct()
    bad = check.where(~F.col("valid")).join(used, "PSX", "left_semi").collect()
    if bad:
        listing = ", ".join(f"{r.PSX!r} ({r.problem})" for r in bad)
        raise InvalidCatalog(f"session files refer to invalid switch entries: {listing}")

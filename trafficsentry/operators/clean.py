"""Clean session log lines: switch tag, start time, byte counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.functions import byte_count, parse_with_formats, switch_code
from trafficsentry.functions.strptime import DEFAULT_DATE_FORMAT
from trafficsentry.sources.tables import SwitchCatalog

CLEAN_COLUMNS = [
    "file_name", "psx_code", "IdPSX", "IdSession", "IdSubscriber",
    "StartSession", "TurnOn", "UpTx", "DownTx", "Traffic",
]


def tag_switch(lines: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Add psx_code from the file name, then IdPSX, Delimiter and DateFormat."""
    return catalog.resolve(lines.withColumn("psx_code", switch_code(F.col("file_name"))))


def clean_session_records(records: DataFrame, catalog: SwitchCatalog, keep_raw: bool = False,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per session line with its switch, parsed start time and numeric bytes.

    TurnOn is StartSession read with the switch's DateFormat (the fallback format
    when the switch is unknown); UpTx and DownTx are the decimal numbers in their
    texts, 0 for junk; Traffic is their sum. With keep_raw the raw byte texts
    stay as RawUpTx and RawDownTx; the columns in carry stay as they are.
    """
    tagged = records.select(
        "file_name", "IdSession", "IdSubscriber", "StartSession", "UpTx", "DownTx",
        switch_code(F.col("file_name")).alias("psx_code"), *carry,
    )
    cat = catalog.table.select(F.col("PSX").alias("_code"), "IdPSX", F.col("DateFormat").alias("_format"))
    joined = tagged.join(cat, tagged["psx_code"] == cat["_code"], "left")
    fmt = F.when(F.col("_code").isNotNull(), F.col("_format")).otherwise(F.lit(DEFAULT_DATE_FORMAT))
    raw = [F.col("UpTx").alias("RawUpTx"), F.col("DownTx").alias("RawDownTx")] if keep_raw else []
    step = joined.select(
        "file_name", "psx_code", "IdPSX", "IdSession", "IdSubscriber", "StartSession",
        parse_with_formats(F.col("StartSession"), fmt, catalog.formats).alias("TurnOn"),
        byte_count(F.col("UpTx")).alias("UpTx"), byte_count(F.col("DownTx")).alias("DownTx"), *raw, *carry,
    )
    return step.select(
        "file_name", "psx_code", "IdPSX", "IdSession", "IdSubscriber", "StartSession",
        "TurnOn", "UpTx", "DownTx", (F.col("UpTx") + F.col("DownTx")).alias("Traffic"),
        *(["RawUpTx", "RawDownTx"] if keep_raw else []), *carry,
    )


REJECTION_REASONS = ["no_session", "no_subscriber", "unknown_switch", "bad_time"]


def rejection_reason() -> F.Column:
    """Why the hourly rollup drops a cleaned line, or null when it keeps it."""
    return (
        F.when(F.col("IdSession").isNull(), F.lit("no_session"))
        .when(F.col("IdSubscriber").isNull(), F.lit("no_subscriber"))
        .when(F.col("IdPSX").isNull(), F.lit("unknown_switch"))
        .when(F.col("TurnOn").isNull(), F.lit("bad_time"))
    )


def record_rejections(records: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Every line the rollup drops, with its raw values and the first reason that applies."""
    clean = clean_session_records(records, catalog, keep_raw=True)
    return (
        clean.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(
            "file_name", "IdSession", "IdSubscriber", "StartSession",
            F.col("RawUpTx").alias("UpTx"), F.col("RawDownTx").alias("DownTx"), "reason",
        )
    )

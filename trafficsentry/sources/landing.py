"""Raw session files of the landing folder.

A raw file is a header line naming the five session fields in the file's own
order, joined by its switch's delimiter, followed by value lines. Files are
small (a switch closes one after a few hundred lines) but numerous, so each
file is one group of rows (file_name, line_no, line) and every step is a join
or aggregation keyed by file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.functions import integer_or_null, switch_code
from trafficsentry.sources.tables import SwitchCatalog

SESSION_FIELDS = ["IdSession", "IdSubscriber", "StartSession", "UpTx", "DownTx"]
DIMENSION_FILES = ["psxattrs.csv", "subscribers.csv"]


def split_fields(line: Column, delimiter: Column, delimiters: list[str]) -> Column:
    """Split a line at every occurrence of its delimiter (no quoting), one branch per delimiter."""
    result = None
    for d in delimiters:
        pattern = "\\Q" + d + "\\E"
        cond = delimiter == F.lit(d)
        val = F.split(line, pattern, -1)
        result = F.when(cond, val) if result is None else result.when(cond, val)
    return result


def field_named(header: Column, fields: Column, name: str) -> Column:
    """The field under the first header field of that name; null if the name is absent or the field missing or empty."""
    place = F.array_position(header, F.lit(name)).cast("int")
    return F.nullif(F.when(place > 0, F.try_element_at(fields, place)), F.lit(""))


def with_fields(lines: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Lines tagged with psx_code, IdPSX and Delimiter, plus their split fields."""
    tagged = catalog.resolve(lines.withColumn("psx_code", switch_code(F.col("file_name"))))
    return tagged.withColumn("fields", split_fields(F.col("line"), F.col("Delimiter"), catalog.delimiters))


def _headers(fielded: DataFrame) -> DataFrame:
    return fielded.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header"))


def line_layout(lines: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Every line with its file's header and whether it is a short or long data line."""
    fielded = with_fields(lines, catalog)
    joined = fielded.join(_headers(fielded), "file_name", "left")
    data = F.col("line_no") > 1
    return (
        joined.withColumn("is_data", data)
        .withColumn("is_long", data & (F.size("fields") > F.size("header")))
        .withColumn("is_short", data & (F.size("fields") < F.size("header")))
    )


def rejected_session_files(lines: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Files skipped whole because some data line has more fields than the header."""
    layout = line_layout(lines, catalog)
    return (
        layout.where("is_long")
        .groupBy("file_name", "psx_code")
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").cast("int").alias("first_bad_line"))
    )


def parse_session_lines(lines: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Data lines of accepted files bound to the five fields by their file's header.

    Fields go to the header name at their position; absent names and missing
    trailing fields are null, as are empty fields. Ids must be integers.
    """
    layout = line_layout(lines, catalog)
    rejected = layout.where("is_long").select("file_name").distinct()
    data = layout.where("is_data").join(rejected, "file_name", "left_anti")

    def value(name: str) -> Column:
        return field_named(F.col("header"), F.col("fields"), name)

    return data.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "psx_code",
        "IdPSX",
        integer_or_null(value("IdSession")).alias("IdSession"),
        integer_or_null(value("IdSubscriber")).alias("IdSubscriber"),
        value("StartSession").alias("StartSession"),
        value("UpTx").alias("UpTx"),
        value("DownTx").alias("DownTx"),
    )


def raw_file_profile(lines: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Per file: header fields, data line count, short and long lines, rejection and reordering."""
    layout = line_layout(lines, catalog)
    standard = F.array(*[F.lit(n) for n in SESSION_FIELDS])
    return (
        layout.groupBy("file_name", "psx_code")
        .agg(
            F.first("header", ignorenulls=True).alias("header"),
            F.count_if(F.col("is_data")).alias("data_lines"),
            F.count_if(F.col("is_short")).alias("short_lines"),
            F.count_if(F.col("is_long")).alias("long_lines"),
        )
        .withColumn("rejected", F.col("long_lines") > 0)
        .withColumn("reordered", F.coalesce(~(F.col("header") == standard), F.lit(True)))
        .select("file_name", "psx_code", "header", "data_lines", "short_lines", "long_lines", "rejected", "reordered")
    )


def is_session_file(name: Column, size: Column) -> Column:
    """A landing file that holds session lines: a non-empty .csv or .txt that is
    not one of the dimension files."""
    return (
        (name.endswith(".csv") | name.endswith(".txt"))
        & (size > 0)
        & ~name.isin(*DIMENSION_FILES)
    )


def session_file_listing(files: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """The landing files a run reads as session logs, with their switch and dialect."""
    listed = files.where(is_session_file(F.col("file_name"), F.col("size_bytes")))
    tagged = catalog.resolve(listed.withColumn("psx_code", switch_code(F.col("file_name"))))
    return tagged.select(
        "file_name", "size_bytes", "landed_at", "psx_code", "IdPSX", "Delimiter", "DateFormat",
        F.col("IdPSX").isNotNull().alias("known"),
    )

"""Which catalog dialect the lines of a session file follow, when its name doesn't tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.functions import strptime_column
from trafficsentry.functions.strptime import validate_format
from trafficsentry.operators.catalog_check import has_valid_dialect
from trafficsentry.sources.landing import field_named


def catalog_dialects(psx_attrs: DataFrame) -> list[tuple[str, str, int | None]]:
    """The catalog's usable (Delimiter, DateFormat) pairs in binary order, each with the switch that alone uses it, or None."""
    dialects = psx_attrs.where(has_valid_dialect()).groupBy("Delimiter", "DateFormat").agg(
        F.count(F.lit(1)).alias("switches"), F.min("Id").cast("int").alias("IdPSX"))
    return [(r.Delimiter, r.DateFormat, r.IdPSX if r.switches == 1 else None) for r in dialects.orderBy("Delimiter", "DateFormat").collect()]


def infer_dialects(lines: DataFrame, dialects: list[tuple[str, str, int | None]]) -> DataFrame:
    """Per file of raw lines (file_name, line_no, line), the dialect that reads most of its start times.

    Line 1 is the header. A line counts for a dialect if its field below StartSession,
    split at the dialect's delimiter, is a time in its format. Of equally good dialects
    the first is taken; Delimiter and DateFormat are null if none reads any line. All
    dialects are scored in one pass over the lines.
    """
    header = lines.where("line_no = 1").select("file_name", F.col("line").alias("_header"))
    data = lines.join(header, "file_name", "left")
    is_data = F.col("line_no") > 1

    def reads(delimiter: str, date_format: str) -> F.Column:
        if validate_format(date_format) is not None:
            return F.lit(False)
        split = lambda line: F.split(line, f"\\Q{delimiter}\\E", -1)
        start = field_named(split(F.col("_header")), split(F.col("line")), "StartSession")
        return is_data & strptime_column(start, date_format).isNotNull()

    counts = [F.count_if(reads(delimiter, date_format)) for delimiter, date_format, _ in dialects]
    choice = [
        F.struct(count.alias("readable"), F.lit(-n).alias("order"), F.lit(delimiter).alias("Delimiter"), F.lit(date_format).alias("DateFormat"), F.lit(switch).cast("int").alias("IdPSX"))
        for n, (count, (delimiter, date_format, switch)) in enumerate(zip(counts, dialects, strict=True))]
    nothing = F.struct(
        F.lit(0).cast("bigint").alias("readable"), F.lit(1).alias("order"), *(F.lit(None).cast(kind).alias(name) for name, kind in (("Delimiter", "string"), ("DateFormat", "string"), ("IdPSX", "int"))))
    best = data.groupBy("file_name").agg(F.count_if(is_data).alias("data_lines"), F.array_max(F.array(nothing, *choice)).alias("best"))
    return best.select("file_name", "data_lines", "best.Delimiter", "best.DateFormat", F.col("best.readable").alias("readable_lines"), "best.IdPSX")

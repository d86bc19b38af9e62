"""A landing folder as a table: one row per file, with its name and whole text.

The switch catalog, the plan document, the watchlist and the session files are taken
apart inside columns, so that a file is a row and no file needs a task, a schema or a
step on the driver of its own. Session files are small but many: each is split, bound
to its header and checked within its row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsentry.functions import integer_or_null, switch_code
from trafficsentry.sources.landing import SESSION_FIELDS, field_named, is_session_file, split_fields
from trafficsentry.sources.tables import SwitchCatalog

CATALOG_FILE = "psxattrs.csv"
PLAN_FILE = "plan.json"
WATCHLIST_FILE = "result_optimized_cleaned2.csv"

# A record ends at a line end outside quotes; empty ones don't match. A field is quoted, with doubled quotes inside, or plain.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|")++'
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)(?=,|$)'


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The text files of a folder on disk as (file_name, content)."""
    # The metadata file name is URL-encoded ('%20' for a space); a literal '+' is kept as it is.
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    files = spark.read.option("pathGlobFilter", "*.{csv,txt,json}").text(folder, wholetext=True)
    return files.where(F.col("_metadata.file_name") != "subscribers.csv").select(name.alias("file_name"), F.col("value").alias("content"))


def _document(documents: DataFrame, name: str) -> DataFrame:
    found = documents.where(F.col("file_name") == name)
    if found.isEmpty():
        raise FileNotFoundError(f"the landing folder has no {name}")
    return found


def csv_rows(content: DataFrame, *columns: str) -> DataFrame:
    """The named columns of CSV texts (column content) with a header line, as text; empty fields are null."""
    records = F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0))
    fields = lambda record: F.transform(
        F.regexp_extract_all(record, F.lit(_FIELD), F.lit(1)),
        lambda f: F.when(f.rlike(r'(?s)^".*"\z'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    rows = content.select(records.alias("records")).select(
        fields(F.element_at("records", 1)).alias("header"), F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record"))
    split = rows.select("header", fields(F.col("record")).alias("fields"))
    return split.select(*[field_named(F.col("header"), F.col("fields"), name).alias(name) for name in columns])


def switch_catalog(documents: DataFrame) -> DataFrame:
    """The switch catalog: Id, PSX (kept as text, so '30.10' stays '30.10'), Delimiter, DateFormat."""
    rows = csv_rows(_document(documents, CATALOG_FILE), "Id", "PSX", "Delimiter", "DateFormat")
    return rows.withColumn("Id", F.col("Id").try_cast("int"))


def watchlist(documents: DataFrame) -> DataFrame:
    """The distinct subscriber ids (Id) that the folder's watchlist names."""
    rows = csv_rows(_document(documents, WATCHLIST_FILE), "Id")
    return rows.select(integer_or_null(F.trim("Id")).alias("Id")).where("Id IS NOT NULL").distinct()


def plans(documents: DataFrame) -> DataFrame:
    """The tariff plans (Id, Enabled) of the plan document.

    It is an array of plan records, an object of arrays ({"Id": [1, 2], ...}) or an object
    of values by index ({"Id": {"0": 1, "1": 2}, ...}), in which a missing value is null.
    """
    document = _document(documents, PLAN_FILE).select(F.try_parse_json("content").alias("document"))
    if document.where("document IS NOT NULL").isEmpty():
        raise ValueError(f"{PLAN_FILE} holds no JSON document")
    explode = documents.sparkSession.tvf.variant_explode
    outer = document.lateralJoin(explode(F.col("document").outer()).select(F.col("pos").alias("outer_pos"), F.col("key").alias("outer_key"), F.col("value").alias("inner")))
    cells = outer.lateralJoin(explode(F.col("inner").outer()))
    by_record = F.col("outer_key").isNull()
    field = F.when(by_record, F.col("key")).otherwise(F.col("outer_key"))
    index = F.when(by_record, F.col("outer_pos").cast("string")).otherwise(F.coalesce("key", F.col("pos").cast("string")))
    value = lambda name, kind: F.max(F.when(field == name, F.try_variant_get("value", "$", kind)))
    return cells.groupBy(index.alias("index")).agg(value("Id", "int").alias("Id"), value("Enabled", "boolean").alias("Enabled")).drop("index")


def session_files(documents: DataFrame, catalog: SwitchCatalog) -> DataFrame:
    """Each session file with its switch, its header's fields and those of all other lines (rows).

    Lines end in LF or CRLF; lines that are empty or hold only spaces don't count.
    """
    files = documents.where(is_session_file(F.col("file_name"), F.octet_length("content")))
    tagged = catalog.resolve(files.withColumn("psx_code", switch_code(F.col("file_name"))))
    lines = F.filter(F.split("content", r"\r?\n", -1), lambda line: F.trim(line) != "")
    split = F.transform(lines, lambda line: split_fields(line, F.col("Delimiter"), catalog.delimiters))
    return (
        tagged.withColumn("_split", split).where(F.size("_split") > 0)
        .select("file_name", "psx_code", "IdPSX", F.element_at("_split", 1).alias("header"), F.slice("_split", F.lit(2), F.size("_split")).alias("rows")))


def _is_long(row: Column) -> Column:
    return F.size(row) > F.size("header")


def rejected_files(files: DataFrame) -> DataFrame:
    """Session files that are skipped whole because a line has more fields than the header."""
    long_rows = F.filter("rows", _is_long)
    return files.where(F.size(long_rows) > 0).select("file_name", "psx_code", F.size(long_rows).cast("bigint").alias("bad_lines"))


def session_records(files: DataFrame) -> DataFrame:
    """The lines of accepted session files, bound to the session fields by each file's own header."""
    accepted = files.where(~F.exists("rows", _is_long))
    lines = accepted.select("file_name", "header", F.explode("rows").alias("fields"))
    values = {name: field_named(F.col("header"), F.col("fields"), name) for name in SESSION_FIELDS}
    values |= {name: integer_or_null(values[name]) for name in ("IdSession", "IdSubscriber")}
    return lines.select("file_name", *[value.alias(name) for name, value in values.items()])

"""Tables kept as one folder per micro-batch, merged as they grow, and their current views.

A batch writes its rows to <table>/batch=<id>; writing the same batch again
replaces that folder only. Mergeable tables (sums, minima) are read by merging
all batches; replaceable tables keep, per key, the rows of the latest batch
that wrote the key.

So that reading doesn't slow down with the number of batches, every MERGED batches are
merged into a segment, every MERGED segments into a larger one, and so on. A segment
counts from the moment its success mark is written, which is the last step of the write:
readers then take it in place of what it was made of. A merge that was cut short leaves
no mark and changes nothing. What a segment replaces stays on disk; superseded_folders
names it for a clean-up.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = 8


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{table.rstrip('/')}/batch={int(batch_id)}")


def _parts(spark: SparkSession, table: str) -> list[tuple[int, int, str]]:
    """All complete parts of a table (first batch, last batch, folder name), larger ones first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in files.listStatus(path) if files.exists(path) else []:
        name = status.getPath().getName()
        if batch := re.fullmatch(r"batch=(\d+)", name):
            found.append((int(batch[1]), int(batch[1]), name))
        elif (segment := re.fullmatch(r"segment-(\d+)-(\d+)-\w+", name)) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(segment[1]), int(segment[2]), name))
    return sorted(found, key=lambda part: (part[0] - part[1], part[0], not part[2].startswith("segment"), part[2]))


def live_folders(spark: SparkSession, table: str) -> list[tuple[int, int, str]]:
    """The parts that a reader needs, in order of their batches: the largest segments, and later batches."""
    live: list[tuple[int, int, str]] = []
    for first, last, name in _parts(spark, table):
        if all(last < other[0] or first > other[1] for other in live):
            live.append((first, last, name))
    return sorted(live)


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that no reader needs any more, because a segment holds their rows."""
    live = {name for *_, name in live_folders(spark, table)}
    return sorted(name for *_, name in _parts(spark, table) if name not in live)


def _read_parts(spark: SparkSession, table: str, parts: list[tuple[int, int, str]]) -> DataFrame | None:
    base = table.rstrip("/")
    batches = [f"{base}/{name}" for *_, name in parts if name.startswith("batch=")]
    segments = [f"{base}/{name}" for *_, name in parts if name.startswith("segment-")]
    logs = [spark.read.parquet(*segments)] if segments else []
    if batches:
        logs.append(spark.read.option("basePath", base).parquet(*batches).withColumn("batch", F.col("batch").cast("bigint")))
    return logs[0].unionByName(logs[1]) if len(logs) == 2 else logs[0] if logs else None


def read_log(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All rows of a table, or those of the batches before a given one, with their batch column; None if no batch was written."""
    return _read_parts(spark, table, [part for part in live_folders(spark, table) if before is None or part[1] < before])


def merge_batches(spark: SparkSession, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the batches before batch_id where enough of them have gathered.

    merge gets rows with their batch column and returns fewer rows that say the same. The
    batch in hand stays as it is, because a stream may repeat it. Each row is merged once
    for each level, so the work for n batches is n times the logarithm of n.
    """
    size = MERGED
    while batch_id and batch_id % size == 0:
        first, last = batch_id - size, batch_id - 1
        parts = [part for part in live_folders(spark, table) if first <= part[0] and part[1] <= last]
        if len(parts) > 1:
            merge(_read_parts(spark, table, parts)).write.option("compression", "zstd").parquet(f"{table.rstrip('/')}/segment-{first}-{last}-{uuid.uuid4().hex}")
        size *= MERGED


def latest_rows(log: DataFrame, keys: list[str], marker_log: DataFrame | None = None) -> DataFrame:
    """Rows of the latest batch that wrote each key, with their batch column.

    marker_log, when given, decides which batch is latest per key (a batch may
    write a key with no rows, withdrawing earlier ones).
    """
    source = marker_log if marker_log is not None else log
    latest = source.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return log.join(latest, keys + ["batch"], "inner")


def matching_rows(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that equal one of the keys, which must be distinct, in all these columns.

    Each key sets one of 16 million bits. These can be broadcast however many keys there are, so
    that the exact join shuffles few rows that match nothing.
    """
    code = F.xxhash64(*columns)
    word, place = F.shiftright(code, 46), code.bitwiseAND(F.lit(63)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    likely = rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", place) == 1)
    # No semi join: Spark would move it before the look-up of the bits.
    return likely.drop("_word", "_bits").join(keys.select(*columns), columns)


def latest_per_key(log: DataFrame, keys: list[str], marker_log: DataFrame | None = None) -> DataFrame:
    """Rows of the latest batch that wrote each key (see latest_rows)."""
    return latest_rows(log, keys, marker_log).drop("batch")

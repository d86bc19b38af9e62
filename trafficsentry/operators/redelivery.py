"""Files that were delivered again under another name, whole or in part.

A file is its set of distinct records. Files with equal sets are told by a fingerprint
(their number of records and sums of two hashes), which merges like any sum. A file that
another one contains shares all its records with it, also its rarest one, so only files
that hold that record are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsentry.session import materialize


def record_key(columns: list[str]) -> Column:
    """Two hashes that stand for a row's values; nulls equal each other and nothing else."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("second"), nulls, *columns).alias("b"))


def redundant_files(rows: DataFrame, columns: list[str], name: str = "file_name") -> DataFrame:
    """Files whose records another file holds too: covered_by (that file), records (its own number) and same (equally many).

    Of files with equal records the one with the smallest name isn't redundant through the
    others. covered_by is the covering file with most records, then the smallest name, so it is never
    redundant itself.
    """
    records = materialize(rows.select(name, record_key(columns).alias("record")).distinct(), "file-records")
    wide = lambda part: F.sum(F.col(f"record.{part}").cast("decimal(38,0)"))
    prints = records.groupBy(name).agg(F.count(F.lit(1)).alias("records"), wide("a").alias("a"), wide("b").alias("b"))
    same = ["records", "a", "b"]
    files = materialize(
        prints.join(prints.groupBy(*same).agg(F.min(name).alias("first")), same).select(name, "records", "first"), "file-sets")

    # From here on each distinct set stands for all its files, under a number. Sets, rarest records and pairs are few beside
    # all records. They are written first: knowing their size, Spark need not shuffle the records to look them up.
    sets = materialize(files.where(F.col(name) == F.col("first")).select("first", "records", F.monotonically_increasing_id().alias("set")), "distinct-sets")
    held = records.join(sets, F.col(name) == F.col("first")).select("set", "record")
    common = held.withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("record")))
    rarest = materialize(common.groupBy("set").agg(F.min(F.struct("files", "record")).alias("rarest")).where("rarest.files > 1"), "rarest-records")
    holders = held.withColumnRenamed("set", "other")
    sizes = sets.select(F.col("set").alias("other"), F.col("first").alias("other_first"), F.col("records").alias("other_records"))
    pairs = materialize(
        rarest.select("set", F.col("rarest.record").alias("record")).join(holders, "record").drop("record")
        .join(sets, "set").join(sizes, "other").where("other_records > records"), "set-pairs")
    shared = (
        held.join(pairs.select("set", "other"), "set").join(holders.join(pairs.select("other").distinct(), "other", "left_semi"), ["other", "record"])
        .groupBy("set", "other").agg(F.count(F.lit(1)).alias("shared")).join(pairs, ["set", "other"]).where("shared = records"))
    largest = shared.groupBy("first").agg(F.min(F.struct((-F.col("other_records")).alias("size"), F.col("other_first").alias("other"))).alias("cover"))
    covered = files.join(largest, "first", "left").withColumn("covered_by", F.coalesce("cover.other", F.when(F.col(name) != F.col("first"), F.col("first"))))
    return covered.where("covered_by IS NOT NULL").select(name, "covered_by", "records", F.col("cover").isNull().alias("same"))

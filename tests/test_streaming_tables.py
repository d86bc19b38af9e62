"""Batch tables read the same before and after merges, from few folders; streamed rollups and scores equal the batch jobs.

The session lines are made up for the test.
"""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from trafficsentry.operators import clean, enrich, rollup, scoring
from trafficsentry.sources.tables import SwitchCatalog
from trafficsentry.streaming import jobs, log_tables


def write_numbers(spark, table, batches):
    for batch in batches:
        log_tables.write_batch(spark.range(3).select((F.col("id") + batch % 2).alias("key"), F.lit(1).alias("n")), table, batch)
        log_tables.merge_batches(spark, table, batch, totals)


def totals(log):
    return log.groupBy("key").agg(F.sum("n").cast("int").alias("n"), F.max("batch").alias("batch"))


def current(spark, table):
    return {r.key: r.n for r in totals(log_tables.read_log(spark, table)).collect()}


def test_reading_takes_few_folders_however_many_batches(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    assert log_tables.read_log(spark, table) is None
    write_numbers(spark, table, range(70))
    assert current(spark, table) == {0: 35, 1: 70, 2: 70, 3: 35}
    live = log_tables.live_folders(spark, table)
    assert [(first, last) for first, last, _ in live] == [(0, 63), *((n, n) for n in range(64, 70))]
    assert len(log_tables.superseded_folders(spark, table)) == 64 + 8


def test_earlier_batches_are_read_without_a_repeated_one(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    write_numbers(spark, table, range(10))
    assert {r.batch for r in log_tables.read_log(spark, table, before=9).select("batch").distinct().collect()} == {6, 7, 8}
    assert log_tables.read_log(spark, f"{scratch_dir}/one", before=0) is None


def test_a_merge_cut_short_or_repeated_changes_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    write_numbers(spark, table, range(8))
    # Rows without a success mark, as a merge leaves them that was ended half-way.
    spark.range(99).select(F.col("id").alias("key"), F.lit(1).alias("n"), F.lit(7).cast("bigint").alias("batch")) \
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/segment-0-7-unfinished")
    before = current(spark, table)
    assert before == {0: 4, 1: 8, 2: 8, 3: 4}
    write_numbers(spark, table, [8])
    write_numbers(spark, table, [8])
    assert current(spark, table) == {key: n + (key < 3) for key, n in before.items()}
    assert len(log_tables.live_folders(spark, table)) == 2


def test_stored_rows_are_looked_up_without_shuffling_the_others(spark):
    """Also when the keys are too many to broadcast: the rows are thinned out first, then joined exactly."""
    numbered = lambda rows: rows.select(F.col("id").alias("a"), (F.col("id") % 97 - 50).alias("b"))
    rows, keys = numbered(spark.range(200_000)), numbered(spark.range(0, 400_000, 100))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = log_tables.matching_rows(rows, keys, ["a", "b"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert 0 <= plan.find("SortMergeJoin") < plan.find("Exchange hashpartitioning(a") < plan.find("BroadcastHashJoin")
        assert sorted(r.a for r in found.collect()) == [*range(0, 200_000, 100)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Twenty files of session lines of two subscribers; many lines land long after later ones."""
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("landing"))
    for n in range(20):
        lines = [("psx_1_a.csv", rng.randrange(4), rng.randrange(2), f"0{rng.randint(1, 3)}-03-2024 {rng.randrange(24)}:05:00",
                  str(rng.randrange(30)), str(rng.randrange(30)), datetime(2024, 3, 5, n)) for _ in range(12)]
        spark.createDataFrame(lines, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    catalog = SwitchCatalog.from_frame(spark.createDataFrame([(1, "1", ",", "%d-%m-%Y %H:%M:%S")], "Id int, PSX string, Delimiter string, DateFormat string"))
    return folder, catalog


def test_streamed_rollup_and_scores_equal_the_batch_jobs(spark, landed, scratch_dir):
    folder, catalog = landed
    hourly = rollup.hourly_rollup(clean.clean_session_records(spark.read.parquet(folder), catalog))
    jobs.run_hourly_rollup(spark, folder, catalog, f"{scratch_dir}/out", f"{scratch_dir}/chk", files_per_batch=1)
    assert len(log_tables.live_folders(spark, f"{scratch_dir}/out/rollup")) < 10
    assert_same_bag(jobs.read_rollup(spark, f"{scratch_dir}/out").toPandas(), hourly.toPandas(), rollup.ROLLUP_COLUMNS)

    jobs.run_rescoring(spark, folder, catalog, f"{scratch_dir}/live", f"{scratch_dir}/live-chk", files_per_batch=2)
    assert_same_bag(jobs.read_scored(spark, f"{scratch_dir}/live").toPandas(), scoring.score_sessions(hourly).toPandas(), scoring.SCORED_COLUMNS)


def test_a_late_line_rescores_only_the_hours_it_bears_on(spark, scratch_dir):
    """Hour 5 arrives late and joins the streaks around it, up to the unflagged hour 12; a later line unflags hour 3."""
    line = lambda hour, up, down, day=1: ("psx_1_a.csv", 100 + hour, 7, f"0{day}-03-2024 {hour:02}:05:00", str(up), str(down), datetime(2024, 3, 5))
    first = [line(hour, 9 if hour != 12 else 0, 1, day) for day in (1, 2) for hour in range(20) if (day, hour) != (1, 5)]
    folder, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for lines in (first, [line(5, 9, 1)], [line(3, 0, 99)]):
        spark.createDataFrame(lines, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    catalog = SwitchCatalog.from_frame(spark.createDataFrame([(1, "1", ",", "%d-%m-%Y %H:%M:%S")], "Id int, PSX string, Delimiter string, DateFormat string"))
    directory = spark.createDataFrame([(7, "client", "P", 1, True)], "IdSubscriber bigint, UID string, Type string, IdPlan int, TurnOn boolean")
    jobs.run_rescoring(spark, folder, catalog, out, f"{scratch_dir}/chk", directory, min_streak=3, files_per_batch=1)

    written = log_tables.read_log(spark, f"{out}/scored").groupBy("batch").agg(F.sort_array(F.collect_set(F.hour("hour"))).alias("hours"), F.count("*").alias("n"))
    assert {r.batch: (r.hours, r.n) for r in written.collect()} == {0: ([*range(20)], 39), 1: ([*range(5, 13)], 8), 2: ([*range(3, 13)], 10)}
    scored = scoring.score_sessions(rollup.hourly_rollup(clean.clean_session_records(spark.read.parquet(folder), catalog)), min_streak=3)
    assert_same_bag(jobs.read_scored(spark, out).toPandas(), scored.toPandas(), scoring.SCORED_COLUMNS)
    alerts = scored.where("Hacked").groupBy("IdSubscriber", F.col("hour").cast("date").alias("day")).agg(
        F.min("hour").alias("first_hour"), F.count("*").alias("flagged_groups"), F.sum("Traffic").alias("flagged_traffic"))
    assert_same_bag(jobs.read_alerts(spark, out).toPandas(), alerts.toPandas(), alerts.columns)
    report = enrich.attach_report(scored.where("Hacked_long"), directory)
    assert_same_bag(jobs.read_report(spark, out).toPandas(), report.toPandas(), enrich.REPORT_COLUMNS)

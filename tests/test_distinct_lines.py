"""De-duplication of streamed lines, with late and re-delivered files made up for the test."""

from datetime import datetime

from trafficsentry.streaming import jobs


def land(spark, folder, hour, *lines):
    rows = [(name, session, 7, None, "1", "2", datetime(2024, 3, 5, hour)) for name, session in lines]
    spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_each_line_passes_once_however_late(spark, scratch_dir):
    landing, out, state = (f"{scratch_dir}/{name}" for name in ("landing", "out", "state"))
    for hour, session in ((12, 1), (13, 2), (14, 3)):
        land(spark, landing, hour, ("a.csv", session), ("a.csv", session))
    jobs.run_distinct_lines(spark, landing, out, state, files_per_batch=1)
    # After a restart: a file that landed long before the others, and one delivered again.
    land(spark, landing, 6, ("b.csv", 1))
    land(spark, landing, 15, ("a.csv", 2), ("a.csv", 4))
    jobs.run_distinct_lines(spark, landing, out, state, files_per_batch=1)
    got = sorted((r.file_name, r.IdSession) for r in jobs.read_distinct_lines(spark, out).collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1)]

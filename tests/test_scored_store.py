"""Looking up subscribers in the stored groups: right rows, and little read for them."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from trafficsentry.plans import detection, scored_store, watchlist


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scored") / "groups")
    scored_store.store_scored(detection.score_sessions(spark, sf001), path, row_group_bytes=64 << 10)
    return path


def rows_read(found):
    """The rows that a scan returned before any filter."""
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_reads_a_small_share(spark, stored):
    rows = spark.read.parquet(stored).groupBy("IdSubscriber").count().orderBy("count", "IdSubscriber").collect()
    all_rows = sum(r["count"] for r in rows)
    few = sorted(r.IdSubscriber for r in rows[:: len(rows) // 3])[:3]
    found = scored_store.rows_in_ranges(spark, stored, [(n, n) for n in few])
    assert {r.IdSubscriber for r in found.collect()} == set(few)
    assert rows_read(found) < all_rows / 4
    assert rows_read(scored_store.rows_in_ranges(spark, stored, [(-5, -5)])) == 0


def test_lookup_equals_filtering_all_groups(spark, stored):
    every = spark.read.parquet(stored)
    ids = every.select(F.col("IdSubscriber").alias("Id")).where("Id % 3 = 0")
    listed = ids.union(ids.limit(5)).union(spark.createDataFrame([(None,), (-1,)], "Id long"))
    assert_same_bag(
        [r.asDict() for r in scored_store.stored_groups(spark, stored, listed).collect()],
        [r.asDict() for r in every.where("IdSubscriber % 3 = 0").collect()], every.columns)
    assert scored_store.stored_groups(spark, stored, listed.where("Id < -1")).isEmpty()


def test_ranges_hold_all_ids(spark):
    ids = spark.range(0, 5000, 7).union(spark.range(10)).withColumnRenamed("id", "Id")
    ranges = scored_store.id_ranges(ids, most=20)
    assert len(ranges) <= 20
    assert all(any(low <= r.Id <= high for low, high in ranges) for r in ids.collect())
    assert scored_store.id_ranges(spark.createDataFrame([(9,), (4,), (9,)], "Id long"), most=20) == [(4, 4), (9, 9)]


def test_watchlist_lookup_equals_its_series(spark, odd):
    series = watchlist.watchlist_series(spark, odd)
    assert_same_bag(
        [r.asDict() for r in scored_store.subscriber_lookup(spark, odd).collect()], [r.asDict() for r in series.collect()], series.columns)

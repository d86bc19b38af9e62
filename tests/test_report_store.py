"""Rebuilding one day of the stored report leaves the other days as they are."""

from helpers import assert_same_bag
from trafficsentry.plans.detection import reprocess_day_rows
from trafficsentry.plans.report_store import store_report_day, stored_report
from trafficsentry.sources.tables import SessionTables

COLUMNS = ["hour", "Id", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"]


def rows(df):
    return [r.asDict() for r in df.select(*COLUMNS).collect()]


def test_only_the_rebuilt_day_changes(spark, sf0001, odd, scratch_dir):
    store = f"{scratch_dir}/report"
    assert stored_report(spark, store) is None
    first, other = SessionTables(spark, sf0001), SessionTables(spark, odd)
    store_report_day(first, store, "2024-03-10")
    store_report_day(first, store, "2024-03-11")
    kept = rows(reprocess_day_rows(first, "2024-03-11"))
    assert kept
    assert_same_bag(rows(stored_report(spark, store)), rows(reprocess_day_rows(first, "2024-03-10")) + kept, COLUMNS)

    store_report_day(other, store, "2024-03-10")
    assert_same_bag(rows(stored_report(spark, store)), rows(reprocess_day_rows(other, "2024-03-10")) + kept, COLUMNS)

    # A day without suspicious traffic replaces nothing but itself.
    store_report_day(first, store, "1999-01-01")
    assert len(rows(stored_report(spark, store))) == len(rows(reprocess_day_rows(other, "2024-03-10"))) + len(kept)

import pandas as pd
import pytest

import bruteforce as bf
from helpers import assert_same_bag
from trafficsentry.plans import detection
from trafficsentry.sources.tables import SessionTables


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    cleaned = bf.clean(load(folder, "session_records"), load(folder, "psx_attrs"))
    hourly = bf.rollup(cleaned)
    scored = bf.score(hourly)
    report = bf.report(scored, load(folder, "subscribers"), load(folder, "accounts"), load(folder, "plans"),
                       load(folder, "individuals"), load(folder, "companies"))
    return {"clean": cleaned, "hourly": hourly, "scored": scored, "report": report}


def test_clean_matches_row_by_row_parse(spark, folder, expected):
    got = detection.clean_session_records(spark, folder).toPandas()
    cols = ["file_name", "psx_code", "IdPSX", "IdSession", "IdSubscriber", "StartSession", "TurnOn", "UpTx", "DownTx"]
    assert_same_bag(got, expected["clean"], cols)


def test_hourly_rollup(spark, folder, expected):
    got = detection.hourly_rollup(spark, folder).toPandas()
    assert_same_bag(got, expected["hourly"], ["IdSession", "IdSubscriber", "hour", "IdPSX", "TurnOn", "Traffic", "UpTx", "DownTx"])


def test_scored_streaks(spark, folder, expected):
    got = detection.score_sessions(spark, folder).toPandas()
    cols = ["IdSession", "IdSubscriber", "hour", "IdPSX", "up_down_ratio", "Hacked", "hour_diff", "streak", "Hacked_long"]
    assert_same_bag(got, expected["scored"], cols)


def test_report(spark, folder, expected):
    got = detection.compromise_report(spark, folder).toPandas()
    assert list(got.columns) == ["Id", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"]
    assert_same_bag(got, expected["report"], ["Id", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"])


def test_sustained_report_uses_streaks(spark, folder):
    tables = SessionTables(spark, folder)
    hourly = bf.rollup(bf.clean(load(folder, "session_records"), load(folder, "psx_attrs")))
    scored2 = bf.score(hourly, min_streak=2)
    exp = bf.report(scored2, load(folder, "subscribers"), load(folder, "accounts"), load(folder, "plans"),
                    load(folder, "individuals"), load(folder, "companies"))
    got = detection.report_rows(tables, min_streak=2).toPandas()
    assert_same_bag(got, exp, ["Id", "UID", "Type", "IdPlan", "TurnOn", "Traffic"])


def test_ordered_report_positions(spark, folder, expected):
    got = detection.ordered_report(spark, folder).toPandas()
    assert sorted(got["seq"]) == list(range(1, len(got) + 1))
    ordered = got.sort_values("seq")
    keys = list(zip(ordered["Id"], ordered["hour"], ordered["IdSession"], ordered["IdPSX"], ordered["UID"], ordered["Type"]))
    assert keys == sorted(keys)
    assert len(got) == len(expected["report"])

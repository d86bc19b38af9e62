"""The report from a landing folder of files, on a small hand-checked folder.

Every row here is made up for the test; the expected rows were worked out by
hand from the rules (threshold 0.924 strict, streaks of consecutive hours).
"""

import json
import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.utils import AnalysisException

from helpers import assert_same_bag
from trafficsentry.operators import scoring
from trafficsentry.plans import folder as folder_jobs
from trafficsentry.sources import documents

SESSIONS_A = """IdSession,IdSubscriber,StartSession,UpTx,DownTx
1,101,01-01-2024 00:10:00,60,50
1,101,01-01-2024 00:05:00,40,50
2,101,01-01-2024 01:00:00,925,1000
3,101,01-01-2024 02:00:00,924,1000
4,101,01-01-2024 03:00:00,1,0
5,101,01-01-2024 05:00:00,7,abc
6,102,01-01-2024 00:00:00,10,1
7,102,01-01-2024 01:00:00,20,1
8,102,01-01-2024 01:30:00,30,1
9,102,not-a-date,99,1
10,,01-01-2024 00:00:00,99,1
11,103,1-1-2024 0:00:00,NaN,0
"""

FILES = {
    "psxattrs.csv": 'Id,PSX,Delimiter,DateFormat\n1,10.1,",",%d-%m-%Y %H:%M:%S\n2,20.2,|,%Y/%m/%d %H:%M:%S\n',
    "psx_10.1_a.csv": SESSIONS_A,
    "psx_20.2_a.txt": "IdSubscriber|IdSession|DownTx|UpTx|StartSession\n103|12|10|50|2024/01/01 01:00:00\n"
                      "104|13|10|60|2024/01/01 00:00:00\n105|14|10|70|2024/01/01 00:00:00\n106|15|10|80|2024/01/01 00:00:00\n",
    "psx_20.2_b.txt": "IdSession|IdSubscriber|StartSession|UpTx|DownTx\n16|107|2024/01/01 00:00:00|90|10\n",
    "psx_99.9_a.csv": "IdSession,IdSubscriber,StartSession,UpTx,DownTx\n17,101,01-01-2024 09:00:00,99,1\n",
    "psx_10.1.csv": "IdSession,IdSubscriber,StartSession,UpTx,DownTx\n18,101,01-01-2024 10:00:00,99,1\n",
    "psx_10.1_header.csv": "IdSession,IdSubscriber,StartSession,UpTx,DownTx\n",
    "psx_10.1_empty.csv": "",
    "subscribers.csv": "IdClient,IdOnPSX\nu1,101\nu2,102\nu3,103\nu4,104\nu5,105\nu7,107\n",
    "result_optimized_cleaned2.csv": "Id\n101\n101\n103\n999\n",
}

EXPECTED_SCORED = [
    (101, 1, 0, 100, 100, True, 1, 1), (101, 2, 1, 925, 1000, True, 1, 2), (101, 3, 2, 924, 1000, False, 1, 0),
    (101, 4, 3, 1, 0, True, 1, 1), (101, 5, 5, 7, 0, True, 2, 1), (102, 6, 0, 10, 1, True, 1, 1),
    (102, 7, 1, 20, 1, True, 1, 2), (102, 8, 1, 30, 1, True, 0, 1), (103, 11, 0, 0, 0, False, 1, 0),
    (103, 12, 1, 50, 10, True, 1, 1), (104, 13, 0, 60, 10, True, 1, 1), (105, 14, 0, 70, 10, True, 1, 1),
    (106, 15, 0, 80, 10, True, 1, 1), (107, 16, 0, 90, 10, True, 1, 1),
]

EXPECTED_REPORT = [
    (101, "u1", "P", 1, True, True, 200.0), (101, "u1", "P", 1, True, True, 1925.0),
    (101, "u1", "P", 1, True, True, 1.0), (101, "u1", "P", 1, True, True, 7.0),
    (102, "u2", "C", 2, False, True, 11.0), (102, "u2", "C", 2, False, True, 21.0),
    (102, "u2", "C", 2, False, True, 31.0), (103, "u3", "1", 1, True, True, 60.0),
    (104, "u4", "P", 1, True, True, 70.0), (104, "u4", "C", 1, True, True, 70.0),
    (107, "u7", "P", 9, None, True, 100.0),
]
REPORT_COLS = ["Id", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"]


def write_folder(root, plan_doc, with_types=True):
    for name, text in FILES.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    pd.DataFrame({"Id": ["u1", "u2", "u3", "u4", "u7"], "IdPlan": [1, 2, 1, 1, 9]}).to_parquet(
        os.path.join(root, "client.parquet"))
    with open(os.path.join(root, "plan.json"), "w") as fh:
        json.dump(plan_doc, fh)
    if with_types:
        pd.DataFrame({"Id": ["u1", "u4", "u7"]}).to_parquet(os.path.join(root, "phisical.parquet"))
        pd.DataFrame({"UID": ["u2", "u4"]}).to_parquet(os.path.join(root, "company.parquet"))
    return root


PLAN_SHAPES = [
    [{"Id": 1, "Enabled": True}, {"Id": 2, "Enabled": False}],
    {"Id": [1, 2], "Enabled": [True, False]},
    {"Id": {"0": 1, "1": 2}, "Enabled": {"0": True, "1": False}},
]


on_disk = folder_jobs.LandingFolder.on_disk


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("plan_doc", PLAN_SHAPES)
def test_report_from_folder(spark, scratch_dir, plan_doc):
    root = write_folder(scratch_dir, plan_doc)
    got = as_dicts(folder_jobs.folder_report(on_disk(spark, root)))
    assert_same_bag(got, [dict(zip(REPORT_COLS, r)) for r in EXPECTED_REPORT], REPORT_COLS)


def test_scored_from_folder(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    scored = scoring.score_sessions(on_disk(spark, root).hourly())
    got = [
        (r.IdSubscriber, r.IdSession, r.hour.hour, r.UpTx, r.DownTx, r.Hacked, r.hour_diff, r.streak)
        for r in scored.collect()
    ]
    assert sorted(got) == sorted(EXPECTED_SCORED)
    assert all(r.hour.date() == datetime(2024, 1, 1).date() for r in scored.collect())


@pytest.mark.parametrize("threshold,min_streak,expected", [
    (0.924, 2, [(101, 1925.0), (102, 21.0)]),
    (0.95, 2, [(102, 21.0)]),
])
def test_report_variants(spark, scratch_dir, threshold, min_streak, expected):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    rows = folder_jobs.folder_report(on_disk(spark, root), threshold, min_streak).collect()
    assert sorted((r.Id, r.Traffic) for r in rows) == sorted(expected)


def test_no_type_tables(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0], with_types=False)
    rows = folder_jobs.folder_report(on_disk(spark, root)).collect()
    assert len(rows) == 10 and {r.Type for r in rows} == {"0"}


def test_watchlist_from_folder(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    series, missing = folder_jobs.watchlist_charts(on_disk(spark, root))
    assert [r.IdSubscriber for r in missing.collect()] == [999]
    rows = series.collect()
    assert len(rows) == 7 and sum(r.Hacked_long for r in rows) == 5
    assert sorted((r.IdSubscriber, r.seq, r.IdSession) for r in rows) == [*((101, n, n) for n in range(1, 6)), (103, 1, 11), (103, 2, 12)]


def test_one_chart_data_set_per_subscriber(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    folder_jobs.write_watchlist_charts(on_disk(spark, root), f"{root}/out")
    assert [r.IdSession for r in spark.read.parquet(f"{root}/out/charts/IdSubscriber=101").collect()] == [1, 2, 3, 4, 5]
    assert [r.IdSubscriber for r in spark.read.parquet(f"{root}/out/missing").collect()] == [999]


def test_blank_lines_do_not_count(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    with open(os.path.join(root, "psx_20.2_blank.txt"), "w") as fh:
        fh.write("\r\n  \r\nIdSession|IdSubscriber|StartSession|UpTx|DownTx\r\n\r\n20|104|2024/01/01 06:00:00|51|10\r\n\r\n")
    rows = folder_jobs.folder_report(on_disk(spark, root)).collect()
    assert sorted(r.Traffic for r in rows if r.Id == 104) == [61.0, 61.0, 70.0, 70.0]


def test_files_with_too_many_fields_are_skipped_and_named(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    with open(os.path.join(root, "psx_20.2_long.txt"), "w") as fh:
        fh.write("IdSession|IdSubscriber|StartSession|UpTx|DownTx\n21|104|2024/01/01 07:00:00|51|10\n1|2|3|4|5|6\n")
    folder = on_disk(spark, root)
    assert {("psx_20.2_long.txt", 1)} <= {(r.file_name, r.bad_lines) for r in folder.rejected_files().collect()}
    assert len(folder_jobs.folder_report(folder).collect()) == len(EXPECTED_REPORT)


def test_plans_named_by_the_subscriber_table(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    with open(os.path.join(root, "subscribers.csv"), "w") as fh:
        fh.write("IdClient,IdOnPSX,IdPlan\nu1,101,2\nu9,102,1\nu3,103,\n")
    pd.DataFrame({"Id": ["u1", "u3"]}).to_parquet(os.path.join(root, "client.parquet"))
    rows = folder_jobs.folder_report(on_disk(spark, root)).collect()
    assert {(r.Id, r.UID, r.IdPlan, r.TurnOn) for r in rows} == {(101, "u1", 2, False), (102, "u9", 1, True)}


@pytest.mark.parametrize("missing", ["psxattrs.csv", "plan.json", "client.parquet", "subscribers.csv", "result_optimized_cleaned2.csv", "sessions"])
def test_missing_inputs_are_errors(spark, scratch_dir, missing):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    other = os.path.join(scratch_dir, "partial")
    os.mkdir(other)
    for name in os.listdir(root):
        if name != missing and os.path.isfile(os.path.join(root, name)) and not (missing == "sessions" and name.startswith("psx_")):
            os.link(os.path.join(root, name), os.path.join(other, name))
    with pytest.raises((FileNotFoundError, AnalysisException)):
        folder_jobs.folder_report(on_disk(spark, other))
        folder_jobs.watchlist_charts(on_disk(spark, other))


def test_switch_codes_stay_text(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "psxattrs.csv"), "w") as fh:
        fh.write('Id,PSX,Delimiter,DateFormat\n5,"10.10",";",%d.%m.%Y %H:%M:%S\n')
    row = documents.switch_catalog(documents.read_documents(spark, scratch_dir)).collect()[0]
    assert (row.Id, row.PSX, row.Delimiter) == (5, "10.10", ";")


def test_file_names_with_spaces(spark, scratch_dir):
    root = write_folder(scratch_dir, PLAN_SHAPES[0])
    with open(os.path.join(root, "psx_20.2_late batch+1.txt"), "w") as fh:
        fh.write("IdSession|IdSubscriber|StartSession|UpTx|DownTx\n19|104|2024/01/01 05:00:00|50|10\n")
    rows = folder_jobs.folder_report(on_disk(spark, root)).collect()
    assert sorted(r.Traffic for r in rows if r.Id == 104) == [60.0, 60.0, 70.0, 70.0]

"""Landing-folder jobs, dialects, turning points and redeliveries against plain loops over files and rows."""

import csv
import io
import json
import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

import bruteforce
from helpers import assert_same_bag
from trafficsentry.operators import coverage, id_repair, redelivery, turning_points
from trafficsentry.plans import folder as folder_jobs
from trafficsentry.plans import incidents, repairs

FIELDS = ["IdSession", "IdSubscriber", "StartSession", "UpTx", "DownTx"]


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def whole(text):
    return int(text) if text and text.lstrip("+-").isdigit() else None


def folder_by_hand(folder):
    """The catalog, plans, watchlist and session records of the stored landing folder, file by file."""
    files = dict(table(folder, "landing_folder").itertuples(index=False, name=None))
    catalog = pd.DataFrame(list(csv.DictReader(io.StringIO(files["psxattrs.csv"]))))
    plans = json.loads(files["plan.json"])
    if isinstance(plans, dict):
        columns = {k: v if isinstance(v, dict) else dict(enumerate(v)) for k, v in plans.items()}
        plans = [{k: v.get(i) for k, v in columns.items()} for i in columns["Id"]]
    listed = {whole(r["Id"]) for r in csv.DictReader(io.StringIO(files["result_optimized_cleaned2.csv"]))} - {None}
    delimiters = {r.PSX: r.Delimiter for r in catalog.itertuples()}
    records = []
    for name, text in files.items():
        if not name.endswith((".csv", ".txt")) or name in ("psxattrs.csv", "subscribers.csv"):
            continue
        rows = [line.split(delimiters.get(bruteforce.code_of(name), ",")) for line in text.replace("\r\n", "\n").split("\n") if line.strip(" ")]
        if rows and all(len(row) <= len(rows[0]) for row in rows):
            for row in rows[1:]:
                named = dict(zip(reversed(rows[0][:len(row)]), reversed(row)))
                records.append({"file_name": name, **{f: named.get(f) or None for f in FIELDS}})
    for r in records:
        r["IdSession"], r["IdSubscriber"] = whole(r["IdSession"]), whole(r["IdSubscriber"])
    frame = pd.DataFrame(records).astype({"IdSession": "Int64", "IdSubscriber": "Int64"})
    scored = bruteforce.score(bruteforce.rollup(bruteforce.clean(frame, catalog)))
    return scored, pd.DataFrame(plans), listed


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def data_folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_report_from_folder_equals_a_loop_over_files(spark, data_folder):
    scored, plans, _ = folder_by_hand(data_folder)
    expected = bruteforce.report(scored, *(table(data_folder, n) for n in ("subscribers", "accounts")), plans, table(data_folder, "individuals"), table(data_folder, "companies"))
    got = folder_jobs.report_from_folder(spark, data_folder)
    assert_same_bag([r.asDict() for r in got.collect()], expected, got.columns)


def test_watchlist_charts_equal_a_loop_over_files(spark, data_folder):
    scored, _, listed = folder_by_hand(data_folder)
    expected = scored[scored["IdSubscriber"].isin(listed)].sort_values(["hour", "IdSession", "IdPSX"])
    expected["seq"] = expected.groupby("IdSubscriber").cumcount() + 1
    got = folder_jobs.watchlist_chart_run(spark, data_folder)
    assert_same_bag([r.asDict() for r in got.collect()], expected, got.columns)


def test_lost_file_dialects_equal_a_loop_over_files(spark, data_folder):
    catalog, lines = table(data_folder, "psx_attrs"), table(data_folder, "session_lines")
    pairs = catalog[["Delimiter", "DateFormat"]].dropna()
    pairs = sorted({p for p in pairs.itertuples(index=False, name=None) if len(p[0]) == 1 and bruteforce.usable_format(p[1])})
    expected = []
    for name, rows in lines.groupby("file_name"):
        if bruteforce.code_of(name) in set(catalog["PSX"]):
            continue
        texts = rows.drop_duplicates().sort_values("line_no")["line"].tolist()
        best = (0, None, None)
        for delimiter, date_format in pairs:
            header = texts[0].split(delimiter)
            at = header.index("StartSession") if "StartSession" in header else 10**6
            read = sum(bruteforce.parse_time((line.split(delimiter) + [None] * 99)[at] if at < 99 else None, date_format) is not None for line in texts[1:])
            if read > best[0]:
                best = (read, delimiter, date_format)
        switches = catalog[(catalog["Delimiter"] == best[1]) & (catalog["DateFormat"] == best[2])]["Id"].tolist()
        expected.append({"file_name": name, "data_lines": len(texts) - 1, "Delimiter": best[1], "DateFormat": best[2],
                         "readable_lines": best[0], "IdPSX": switches[0] if len(switches) == 1 else None})
    got = repairs.lost_file_dialects(spark, data_folder)
    assert_same_bag([r.asDict() for r in got.collect()], pd.DataFrame(expected).astype({"IdPSX": "Int64"}), got.columns)


def plain_turns(rows):
    """rows: (hour, heavy, up, down) in order; the changes of one subscriber, with the hours and bytes of each."""
    bad, score, since, changes = False, 0, None, []
    for hour, heavy, _, _ in rows:
        if heavy != bad:
            since = hour if score == 0 else since
            score += 1
        else:
            score = max(0, score - 1)
        if score == 3:
            bad, score = not bad, 0
            changes.append((since, hour, "compromised" if bad else "normal"))
    ends = [c[0] for c in changes[1:]] + [datetime.max]
    spans = [[r for r in rows if c[0] <= r[0] < end] for c, end in zip(changes, ends)]
    return [(*c, len(s), sum(r[2] for r in s), sum(r[3] for r in s)) for c, s in zip(changes, spans)]


def test_turning_points_equal_a_loop(spark):
    rng, rows, expected = random.Random(4), [], []
    for subscriber in range(60):
        hours = sorted(rng.sample(range(400), rng.randint(1, 150)))
        share = rng.choice([0.2, 0.5, 0.8])
        series = [(datetime(2024, 1, 1) + timedelta(hours=h), rng.random() < share, float(h), 1.0) for h in hours]
        rows += [(subscriber, hour, 2.0 if heavy else 0.924, up, down) for hour, heavy, up, down in series]
        expected += [(subscriber, *turn) for turn in plain_turns(series)]
    frame = spark.createDataFrame(rows, "IdSubscriber long, hour timestamp_ntz, ratio double, UpTx double, DownTx double")
    assert len(expected) > 60
    assert sorted(map(tuple, turning_points.turning_points(frame, 0.924).collect())) == sorted(expected)


def test_account_turning_points_alternate(spark, data_folder):
    rows = sorted(incidents.account_turning_points(spark, data_folder).collect(), key=lambda r: (r.IdSubscriber, r.change_hour))
    states = {}
    for r in rows:
        states.setdefault(r.IdSubscriber, []).append(r.state)
    assert all(s == (["compromised", "normal"] * len(s))[:len(s)] for s in states.values())


def plain_redundant(files):
    found = []
    for name, records in files.items():
        better = [(-len(other), o) for o, other in files.items() if o != name and records <= other and (len(other) > len(records) or o < name)]
        if better:
            size, cover = min(better)
            found.append((name, cover, len(records), -size == len(records)))
    return sorted(found)


def test_redundant_files_equal_a_comparison_of_all_sets(spark):
    rng = random.Random(9)
    values = [None, "", "a", "b"]
    pool = [(rng.choice(values), rng.choice(values), n // 3) for n in range(60)]
    files = {f"f{n:02d}": {*rng.sample(pool, rng.randint(1, 12))} for n in range(25)}
    for n in range(25, 60):
        source = sorted(files[f"f{rng.randrange(n):02d}"], key=str)
        files[f"f{n:02d}"] = {*source[:rng.randint(1, len(source))]}
    rows = [(name, *record) for name, records in files.items() for record in [*records, *list(records)[:2]]]
    got = redelivery.redundant_files(spark.createDataFrame(rows, "file_name string, x string, y string, z long"), ["x", "y", "z"])
    expected = plain_redundant(files)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 20


def test_gaps_at_both_ends_and_switches_without_rows(spark):
    hour = lambda n: datetime(2024, 1, 1, n)
    active = spark.createDataFrame([(1, hour(2)), (1, hour(3)), (1, hour(5)), (2, hour(0)), (2, hour(6))], "IdPSX int, hour timestamp_ntz")
    got = coverage.coverage_gaps(active, spark.createDataFrame([(1,), (2,), (3,)], "IdPSX int"), "IdPSX").collect()
    assert sorted((r.IdPSX, r.gap_start.hour, r.gap_end.hour, r.hours) for r in got) == [(1, 0, 1, 2), (1, 4, 4, 1), (1, 6, 6, 1), (2, 1, 5, 5), (3, 0, 6, 7)]
    assert coverage.coverage_gaps(active.where("false"), active.select("IdPSX").distinct(), "IdPSX").isEmpty()


def test_nearest_ids(spark):
    known = ["c07-1", "c07-2", "C07-2", "x", "ab", "äb"]
    lost = {"c07-1 ": (0, 1, "c07-1"), "C07-3": (1, 3, None), "c7-1": (1, 1, "c07-1"), "c07-12": (1, 3, None), "": (1, 1, "x"), "ba": (None, 0, None), "b": (1, 3, None), "öb": (1, 2, None)}
    ids = lambda texts: spark.createDataFrame([(t,) for t in texts], "Id string")
    assert {r.Id: (r.distance, r.candidates, r.likely_id) for r in id_repair.nearest_ids(ids(lost), ids(known), "Id").collect()} == lost


def test_ids_filed_under_their_neighbours_are_not_sent_to_every_task(spark, scratch_dir, capsys):
    spark.createDataFrame([("c07-1",), ("c07-2",)], "Id string").write.parquet(f"{scratch_dir}/ids")
    ids = spark.read.parquet(f"{scratch_dir}/ids")
    id_repair.nearest_ids(ids, ids, "Id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [neighbour" in plan and "BroadcastHashJoin [neighbour" not in plan

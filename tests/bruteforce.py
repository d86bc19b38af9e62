"""Straightforward pandas versions of the detection chain, for comparison in tests.

They follow the rules row by row (Python's strptime per line, a loop over each
subscriber's ordered rows for streaks) on the small tables the tests read.
"""

from __future__ import annotations

import math
import re
from datetime import datetime

import pandas as pd

DEFAULT_FORMAT = "%d-%m-%Y %H:%M:%S"
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def code_of(name):
    parts = name.split("_")
    if len(parts) > 1 and parts[0] == "psx":
        return parts[1]
    return None


def parse_time(text, fmt):
    if text is None or fmt is None:
        return None
    if text != text.strip(" ") or text == "":
        return None
    try:
        return datetime.strptime(text, fmt)
    except ValueError:
        return None


def to_bytes(text):
    if text is None:
        return 0.0
    t = text.strip(" ")
    if DECIMAL.match(t):
        return float(t)
    return 0.0


def clean(records: pd.DataFrame, catalog: pd.DataFrame) -> pd.DataFrame:
    cat = {}
    for row in catalog.sort_values("Id").itertuples():
        if row.PSX is not None and row.PSX not in cat:
            cat[row.PSX] = row
    out = []
    for r in records.itertuples(index=False):
        code = code_of(r.file_name)
        entry = cat.get(code) if code is not None else None
        fmt = entry.DateFormat if entry is not None else DEFAULT_FORMAT
        up, down = to_bytes(r.UpTx), to_bytes(r.DownTx)
        out.append({
            "file_name": r.file_name, "psx_code": code,
            "IdPSX": int(entry.Id) if entry is not None else None,
            "IdSession": None if pd.isna(r.IdSession) else int(r.IdSession),
            "IdSubscriber": None if pd.isna(r.IdSubscriber) else int(r.IdSubscriber),
            "StartSession": r.StartSession, "TurnOn": parse_time(r.StartSession, fmt),
            "UpTx": up, "DownTx": down, "Traffic": up + down,
        })
    return pd.DataFrame(out)


def rollup(cleaned: pd.DataFrame) -> pd.DataFrame:
    groups = {}
    for r in cleaned.itertuples(index=False):
        if r.IdSession is None or r.IdSubscriber is None or r.TurnOn is None or r.IdPSX is None:
            continue
        if any(isinstance(v, float) and math.isnan(v) for v in (r.IdSession, r.IdSubscriber, r.IdPSX)):
            continue
        if pd.isna(r.TurnOn):
            continue
        hour = r.TurnOn.replace(minute=0, second=0, microsecond=0)
        key = (int(r.IdSession), int(r.IdSubscriber), hour, int(r.IdPSX))
        g = groups.setdefault(key, {"TurnOn": r.TurnOn, "Traffic": 0.0, "UpTx": 0.0, "DownTx": 0.0})
        g["TurnOn"] = min(g["TurnOn"], r.TurnOn)
        g["Traffic"] += r.Traffic
        g["UpTx"] += r.UpTx
        g["DownTx"] += r.DownTx
    rows = [
        {"IdSession": k[0], "IdSubscriber": k[1], "hour": k[2], "IdPSX": k[3], **v}
        for k, v in groups.items()
    ]
    return pd.DataFrame(rows, columns=["IdSession", "IdSubscriber", "hour", "IdPSX", "TurnOn", "Traffic", "UpTx", "DownTx"])


def score(hourly: pd.DataFrame, threshold=0.924, min_streak=1) -> pd.DataFrame:
    df = hourly.sort_values(["IdSubscriber", "hour", "IdSession", "IdPSX"]).reset_index(drop=True)
    ratios, hacked, diffs, streaks = [], [], [], []
    prev_sub, prev_hour, prev_streak = None, None, 0
    for r in df.itertuples(index=False):
        down = 1.0 if r.DownTx == 0 else r.DownTx
        ratio = r.UpTx / down
        h = (not math.isnan(ratio)) and ratio > threshold
        if r.IdSubscriber != prev_sub:
            diff = 1
            has_prev = False
        else:
            a = r.hour.to_pydatetime() if isinstance(r.hour, pd.Timestamp) else r.hour
            b = prev_hour.to_pydatetime() if isinstance(prev_hour, pd.Timestamp) else prev_hour
            diff = int((a - b).total_seconds() // 3600)
            has_prev = True
        if not h:
            s = 0
        elif has_prev and diff == 1:
            s = prev_streak + 1
        else:
            s = 1
        ratios.append(ratio)
        hacked.append(h)
        diffs.append(diff)
        streaks.append(s)
        prev_sub, prev_hour, prev_streak = r.IdSubscriber, r.hour, s
    df["up_down_ratio"] = ratios
    df["Hacked"] = hacked
    df["hour_diff"] = diffs
    df["streak"] = streaks
    df["Hacked_long"] = df["Hacked"] & (df["streak"] >= min_streak)
    return df


def report(scored: pd.DataFrame, subscribers, accounts, plans, individuals, companies) -> pd.DataFrame:
    types = []
    if individuals is not None:
        types += [(u, "P") for u in individuals["Id"] if u is not None]
    if companies is not None:
        types += [(u, "C") for u in companies["UID"] if u is not None]
    subs = {}
    for r in subscribers.itertuples(index=False):
        if pd.isna(r.IdOnPSX):
            continue
        subs.setdefault(int(r.IdOnPSX), []).append(r.IdClient)
    accs = {}
    for r in accounts.itertuples(index=False):
        accs.setdefault(r.Id, []).append(None if pd.isna(r.IdPlan) else int(r.IdPlan))
    plan = {int(r.Id): (None if pd.isna(r.Enabled) else bool(r.Enabled)) for r in plans.itertuples(index=False)}
    tmap = {}
    for u, t in types:
        tmap.setdefault(u, []).append(t)
    out = []
    for r in scored[scored["Hacked_long"]].itertuples(index=False):
        for uid in subs.get(int(r.IdSubscriber), []):
            if uid is None:
                continue
            for p in accs.get(uid, []):
                if p is None:
                    continue
                tlist = tmap.get(uid, ["1"]) if types else ["0"]
                for t in tlist:
                    out.append({"Id": int(r.IdSubscriber), "UID": uid, "Type": t, "IdPlan": p,
                                "TurnOn": plan.get(p), "Hacked": True, "Traffic": r.Traffic,
                                "hour": r.hour, "IdSession": r.IdSession, "IdPSX": r.IdPSX})
    return pd.DataFrame(out)


def usable_format(text):
    """True for a date format that holds only the directives the switches may use, and at least one."""
    directives = re.findall(r"%(.?)", text.replace("%%", ""))
    return bool(directives) and all(d and d in "dmYyHMS" for d in directives)

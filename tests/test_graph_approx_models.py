"""Components against a union-find, approximate answers against their bounds,
and the shape of the model outputs."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trafficsentry.plans import approx, detection


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def union_find_components(subs: pd.DataFrame):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in subs.itertuples(index=False):
        if r.IdClient is not None:
            parent.setdefault(("c", r.IdClient), ("c", r.IdClient))
        if r.IdClient is not None and not pd.isna(r.IdOnPSX):
            s = ("s", int(r.IdOnPSX))
            parent.setdefault(s, s)
            union(("c", r.IdClient), s)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        clients = sorted(m[1] for m in members if m[0] == "c")
        if not clients:
            continue
        subs_n = sum(1 for m in members if m[0] == "s")
        comp = min(clients, key=lambda c: c.encode())
        for c in clients:
            out[c] = (comp, len(clients), subs_n)
    return out


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {
        (r.IdPSX, r.day): r.n
        for r in detection.hourly_rollup(spark, folder)
        .selectExpr("IdPSX", "cast(hour as date) as day", "IdSubscriber")
        .groupBy("IdPSX", "day").agg(F.count_distinct("IdSubscriber").alias("n")).collect()
    }
    got = {(r.IdPSX, r.day): r.approx_subscribers for r in approx.approx_distinct_subscribers(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, folder):
    groups = detection.score_sessions(spark, folder).select("IdPSX", "up_down_ratio").toPandas()
    for r in approx.approx_ratio_quantiles(spark, folder).collect():
        vals = sorted(groups[groups.IdPSX == r.IdPSX].up_down_ratio)
        n = len(vals)
        assert r.groups == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_talkers_bounds(spark, folder):
    per = detection.hourly_rollup(spark, folder).groupBy("IdSubscriber").agg({"Traffic": "sum"}).toPandas()
    per.columns = ["IdSubscriber", "t"]
    total = per.t.sum()
    got = {r.IdSubscriber: r for r in approx.approx_top_talkers(spark, folder).collect()}
    for row in per.itertuples(index=False):
        if row.t >= 0.01 * total:
            assert row.IdSubscriber in got
        if row.t < 0.005 * total:
            assert row.IdSubscriber not in got
    for sub, r in got.items():
        t = float(per[per.IdSubscriber == sub].t.iloc[0])
        assert abs(r.est_traffic - t) <= 0.001 * total

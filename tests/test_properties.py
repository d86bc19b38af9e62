"""Properties of scoring on random made-up session groups."""

from datetime import datetime, timedelta

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from helpers import assert_same_bag
from trafficsentry.operators import scoring

BASE = datetime(2024, 3, 4)

# Made-up hourly groups: few subscribers and hours, so ties, gaps and
# same-hour sessions are frequent.
group = st.tuples(
    st.integers(1, 3),            # subscriber
    st.integers(1, 6),            # session
    st.integers(0, 8),            # hour offset
    st.sampled_from([101, 203]),  # switch
    st.integers(0, 30),           # upload
    st.integers(0, 30),           # download
)


def frame(spark, rows):
    seen = {}
    for sub, sess, h, psx, up, down in rows:
        seen[(sess, sub, h, psx)] = (up, down)
    data = [
        (sess, sub, BASE + timedelta(hours=h), psx, BASE + timedelta(hours=h), float(up + down), float(up), float(down))
        for (sess, sub, h, psx), (up, down) in seen.items()
    ]
    schema = ("IdSession bigint, IdSubscriber bigint, hour timestamp_ntz, IdPSX int, TurnOn timestamp_ntz, "
              "Traffic double, UpTx double, DownTx double")
    return spark.createDataFrame(data, schema), pd.DataFrame(
        data, columns=["IdSession", "IdSubscriber", "hour", "IdPSX", "TurnOn", "Traffic", "UpTx", "DownTx"])


COLS = ["IdSession", "IdSubscriber", "hour", "IdPSX", "Hacked", "hour_diff", "streak", "Hacked_long"]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(group, min_size=1, max_size=25), min_streak=st.integers(1, 3))
def test_streaks_match_row_by_row(spark, rows, min_streak):
    df, pdf = frame(spark, rows)
    got = scoring.score_sessions(df.repartition(3), min_streak=min_streak)
    got = [r.asDict() for r in got.collect()]
    assert_same_bag(got, bf.score(pdf, min_streak=min_streak), COLS)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(group, min_size=1, max_size=25))
def test_raising_parameters_never_adds_flags(spark, rows):
    df, _ = frame(spark, rows)
    def flagged(threshold, min_streak):
        return {
            (r.IdSession, r.IdSubscriber, r.hour, r.IdPSX)
            for r in scoring.sustained_groups(df, threshold, min_streak).collect()
        }
    base = flagged(0.924, 1)
    assert flagged(0.95, 1) <= base
    assert flagged(0.924, 2) <= base
    assert flagged(0.95, 2) <= flagged(0.924, 2)

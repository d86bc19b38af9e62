"""Flag changes through late lines equal scoring both sets of lines and comparing the flags."""

import pytest

from helpers import assert_same_bag
from trafficsentry.operators import scoring
from trafficsentry.operators.rollup import GROUP_KEYS
from trafficsentry.plans import detection, lateness
from trafficsentry.sources.tables import SessionTables


@pytest.mark.parametrize("folder_name", ["sf0001", "odd", "sf001"])
def test_flag_changes_equal_two_scorings(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)

    def flags(groups):
        return {tuple(r[k] for k in GROUP_KEYS): r.Hacked_long for r in scoring.score_sessions(groups).collect()}

    final, early = flags(detection.hourly_rollup(spark, folder)), flags(lateness.on_time_rollup(SessionTables(spark, folder)))
    assert early.keys() <= final.keys()
    expected = [
        dict(zip(GROUP_KEYS, key, strict=True), on_time_flag=early.get(key), final_flag=flag)
        for key, flag in final.items() if early.get(key) != flag]
    assert expected
    got = [r.asDict() for r in lateness.late_line_flag_changes(spark, folder).collect()]
    assert_same_bag(got, expected, [*GROUP_KEYS, "on_time_flag", "final_flag"])

"""Lasting changes of weekly volume in series made up for the test."""

import datetime as dt

from scorebook.plans.incident_flow import incident_level_shifts

SCHEMA = "incident_type string, incident_date date"
START = dt.date(2024, 1, 1)  # a Monday


def test_planted_shifts_are_found_and_steady_types_left_alone(spark):
    rows = [(None, START), ("rising", None)]
    for week in range(40):
        counts = {"rising": (4 if week < 25 else 9) + week % 2, "steady": 5 + week % 3, "flat": 2,
                  "new": 0 if week < 12 else 3 + week % 2, "burst": 30 if week == 20 else 4}
        rows += [(kind, START + dt.timedelta(7 * week + k % 7)) for kind, n in counts.items() for k in range(n)]
    rows.append(("flat", START + dt.timedelta(7 * 39 + 6)))  # completes the last week
    found = {r.incident_type: r for r in incident_level_shifts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(k for k, r in found.items() if r.lasting) == ["new", "rising"]
    assert sorted(found) == ["burst", "flat", "new", "rising", "steady"]
    assert found["rising"].shift_week == START + dt.timedelta(7 * 25)
    assert found["new"].shift_week == START + dt.timedelta(7 * 12) and found["new"].weekly_before == 0
    assert 4 < found["rising"].weekly_before < 5 and 9 < found["rising"].weekly_after < 10


def test_too_few_weeks_have_no_shift(spark):
    every_week = [("a", START + dt.timedelta(days)) for days in (0, 13)]
    for rows in ([], [("a", START)], [("a", START), ("a", START + dt.timedelta(10))], every_week):
        assert incident_level_shifts(spark.createDataFrame(rows, SCHEMA)).count() == 0

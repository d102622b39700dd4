"""Cleaning incidents, following their versions, and notifying about checks, on invented rows."""

import datetime as dt

from scorebook.operators.checks import Rule
from scorebook.plans.cleaning import clean_incidents
from scorebook.plans.loads import incident_version_history
from scorebook.plans.quality import check_notifications
from scorebook.sources.schemas import INCIDENT_SCHEMA
from tests.helpers import incidents

DAY = dt.datetime(2024, 3, 1)


def test_labels_are_standardised_and_broken_rows_set_aside(spark):
    rules = [Rule(1, "stage_incidents", "severity", "accepted_values", ("Low", "High")),
             Rule(2, "stage_incidents", "region", "not_null")]
    rows = incidents(spark, [
        {"incident_id": "a", "severity": " lOW  "}, {"incident_id": "b", "severity": "High"},
        {"incident_id": "b", "severity": "High"}, {"incident_id": "c", "severity": "hi gh"},
        {"incident_id": "d", "severity": "high ", "region": None}, {"incident_id": None, "severity": None}])
    clean, aside = clean_incidents(rows, rules)
    assert sorted((r.incident_id or "", r.severity) for r in clean.collect()) == [
        ("", None), ("a", "Low"), ("b", "High"), ("b", "High")]
    assert sorted((r.incident_id, r.severity) for r in aside.collect()) == [("c", "hi gh"), ("d", "high ")]
    again, none = clean_incidents(clean, rules)
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect())) and none.count() == 0


def test_versions_cover_the_time_since_the_first_line(spark):
    def line(path, number, days, severity):
        text = f"a,2024-03-01,x,{severity},x,x,x,x,1,TRUE,1,x,x,x"
        return path, "incidents", number, DAY + dt.timedelta(days=days), text

    paths = [("f", 0), ("g", 1), ("h", 1), ("i", 2), ("j", 3)]
    drops = spark.createDataFrame(
        [(p, "incidents", 1, DAY + dt.timedelta(days=n), INCIDENT_SCHEMA.header) for p, n in paths]
        # Of the two lines of day 1 the one of the later path counts; day 2 repeats it.
        + [line("f", 2, 0, "Low"), line("g", 2, 1, "Low"), line("h", 2, 1, "High"), line("i", 2, 2, "High"),
           line("j", 2, 3, "NULL")],
        "file_path string, source string, line_no int, received_at timestamp, line string")
    stored = incidents(spark, [{"incident_id": "a", "severity": "Old"}] * 2 + [{"incident_id": "b", "severity": "Old"}])
    found = {(r.incident_id, r.severity, r.valid_from, r.valid_to)
             for r in incident_version_history(stored, drops).collect()}
    day = [DAY + dt.timedelta(days=n) for n in range(4)]
    assert found == {("a", "Old", None, day[0]), ("a", "Low", day[0], day[1]), ("a", "High", day[1], day[3]),
                     ("a", None, day[3], None), ("b", "Old", None, None)}
    assert incident_version_history(stored, drops).count() == 5


def test_notifications_name_the_change_of_each_failing_rule(spark):
    def report(*failures):
        return spark.createDataFrame([(i, "r", "c", "not_null", n) for i, n in enumerate(failures)],
                                     "rule_id long, relation string, column_name string, check_name string, failures long")

    found = check_notifications(report(0, 0, 2, 3), report(0, 5, 0, 1)).collect()
    assert {(r.rule_id, r.state, r.previous_failures, r.failures) for r in found} == {
        (1, "new", 0, 5), (2, "recovered", 2, 0), (3, "ongoing", 3, 1)}

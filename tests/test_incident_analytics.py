"""Hand-worked rows for reports on addresses and systems."""

from scorebook.plans.incident_analytics import affected_system_exposure, source_ip_first_seen
from scorebook.plans.incidents import critical_incidents_job
from scorebook.plans.refresh import Refresh
from scorebook.sources.storage import ReportStore
from tests.helpers import d, incidents


def test_source_addresses_are_taken_as_written(spark):
    rows = incidents(spark, [
        {"source_ip": "1.1.1.1", "incident_date": d("2024-02-01"), "region": "b"},
        {"source_ip": "1.1.1.1", "incident_date": d("2024-01-01"), "region": "B"},
        {"source_ip": " 1.1.1.1", "incident_date": None, "region": None},
        {"source_ip": None}])
    assert sorted(map(tuple, source_ip_first_seen(rows).collect())) == [
        (" 1.1.1.1", None, None, []), ("1.1.1.1", d("2024-01-01"), d("2024-02-01"), ["B", "b"])]


def test_a_system_counts_once_per_incident(spark):
    rows = incidents(spark, [
        {"affected_systems": "Mail; Web ;Mail;; ", "severity": "Critical", "impact_score": 1.0},
        {"affected_systems": "Web", "severity": "critical", "impact_score": 1.01},
        {"affected_systems": "mail", "impact_score": None}, {"affected_systems": None}])
    assert sorted(map(tuple, affected_system_exposure(rows).collect())) == [
        ("Mail", 1, 1, 1.0), ("Web", 2, 1, 1.01), ("mail", 1, 0, None)]


def test_named_refresh_leaves_other_reports(spark, sf0001, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    rows = {r.dataset: r for r in Refresh(spark, sf0001, store).run_named(["critical_incidents"]).collect()}
    assert set(rows) == {"critical_incidents", "stage_incidents", "incident_reports"}
    assert store.exists("critical_incidents") and not store.exists("regional_analysis")
    assert rows["critical_incidents"].rows == critical_incidents_job(spark, sf0001).count()

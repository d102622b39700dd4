"""Refreshes of changed datasets, and removal of old versions."""

import datetime as dt

import pytest

from scorebook.plans.changes import STATE_TABLE, contents, definitions, refresh_changed
from scorebook.plans.refresh import Refresh
from scorebook.sources.storage import ReportStore
from tests.compare import normalized
from tests.helpers import matches
from tests.test_refresh import _clean_inputs

INCIDENT_REPORTS = {"critical_incidents", "incident_summary_by_type", "regional_analysis"}
PLAYER_REPORTS = {"weekly_top_scorers", "weekly_player_form"}
REPORTS = sorted({*INCIDENT_REPORTS, *PLAYER_REPORTS, "weekly_team_performance"})


def _affected(rows):
    return {r.dataset for r in rows if r.affected}


def test_only_changed_datasets_and_their_readers_are_rebuilt(spark, sf0001, tmp_path):
    inputs = _clean_inputs(spark, str(tmp_path / "in"), sf0001)
    store = ReportStore(spark, str(tmp_path / "reports"))
    assert len(_affected(refresh_changed(Refresh(spark, inputs, store)).collect())) == 12
    assert _affected(refresh_changed(Refresh(spark, inputs, store)).collect()) == set()
    before = {n: store.current_version(n) for n in REPORTS}

    # Player lines name matches that are gone now, so a check on players fails as well.
    matches(spark, [{"match_id": "M1"}, {"match_id": "M1"}]).write.mode("overwrite").parquet(
        f"{inputs}/match_results.parquet")
    found = refresh_changed(Refresh(spark, inputs, store)).collect()
    assert _affected(found) == {"match_results", "stage_matches", "weekly_team_performance", *PLAYER_REPORTS}
    assert {n for n in REPORTS if store.current_version(n) == before[n]} == INCIDENT_REPORTS
    full = ReportStore(spark, str(tmp_path / "full"))
    expected = Refresh(spark, inputs, full).run_all().collect()
    assert {(r.dataset, r.rows, r.failed_rules) for r in found} == {(r.dataset, r.rows, r.failed_rules) for r in expected}
    for name in [*REPORTS, "quality_report"]:
        same = [c for c in full.read(name).columns if c != "loaded_at"]
        assert normalized(store.read(name).select(same).collect()) == normalized(full.read(name).select(same).collect())


def test_a_changed_definition_affects_its_readers(spark, sf0001, tmp_path):
    inputs = _clean_inputs(spark, str(tmp_path / "in"), sf0001)
    store = ReportStore(spark, str(tmp_path / "reports"))
    refresh_changed(Refresh(spark, inputs, store))
    old = store.read(STATE_TABLE).selectExpr("dataset", "IF(dataset = 'stage_player_stats', 'old', state) AS state")
    store.write(spark.createDataFrame(old.collect(), old.schema), STATE_TABLE)
    assert _affected(refresh_changed(Refresh(spark, inputs, store)).collect()) == {"stage_player_stats", *PLAYER_REPORTS}


def test_digests_count_repeats_but_not_order(spark, sf0001):
    rows = [{"match_id": "A", "referee": None, "stadium": "x"}, {"match_id": "B"}, {"match_id": "B"}]
    digest = lambda table: contents({"t": matches(spark, table)})["t"]
    assert digest(rows) == digest(rows[::-1])
    assert digest(rows) != digest(rows[:2])
    assert digest(rows[:1]) != digest([{"match_id": "A", "referee": "x", "stadium": None}])
    assert digest([]) != digest(rows)
    tags = Refresh(spark, sf0001, None).tags
    assert definitions(spark, tags) == definitions(spark, tags)
    assert len(set(definitions(spark, tags).values())) == 12


@pytest.mark.parametrize("days, left", [(10, [2, 3]), (1, [3]), (0, [3]), (30, [1, 2, 3])])
def test_old_versions_expire_but_never_the_current_one(spark, tmp_path, days, left):
    now = [0.0]
    store = ReportStore(spark, str(tmp_path), clock=lambda: now[0])
    other = ReportStore(spark, str(tmp_path), clock=lambda: 0.0)
    foreign = other.write(spark.range(9), "other")
    paths = []
    for day in (1, 8, 15):
        now[0] = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc).timestamp()
        paths.append(store.write(spark.range(day), "table"))
    assert store.expire(dt.timedelta(days=days)) == [p for i, p in enumerate(paths, 1) if i not in left]
    assert store.expire(dt.timedelta(days=days)) == []
    assert store.read("table").count() == 15
    assert [i for i, p in enumerate(paths, 1) if store.current_version("table") and store._exists(p)] == left
    assert other.current_version("other") == foreign

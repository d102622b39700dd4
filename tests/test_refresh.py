"""Refresh jobs: gating on failed checks, resuming a stopped run, incremental weeks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scorebook.plans import football
from scorebook.plans.refresh import (
    Refresh, StepFailed, incremental_weekly_refresh, record_refresh, write_weekly_team_table,
)
from scorebook.sources.schemas import INCIDENT_SCHEMA, MATCH_SCHEMA, PLAYER_STAT_SCHEMA
from scorebook.sources.storage import ReportStore
from scorebook.sources.tables import read_table
from tests.compare import normalized


def _clean_inputs(spark, folder, sf0001, bad_severity=False):
    # Invented clean rows for every raw table; the rule and tag declarations are copied.
    incidents = [(f"I{i}", dt.date(2024, 1, 1 + i % 28), "Malware", "Low", "x", "1.2.3.4", "5.6.7.8",
                  "x", 5.0, True, 2.0, "x", "Europe", "Bank") for i in range(20)]
    if bad_severity:
        incidents[3] = incidents[3][:3] + (None,) + incidents[3][4:]
    matches = [(f"M{i}", dt.date(2024, 1, 1 + i), "2023-24", 1 + i // 2, "Ash", "Birch", i % 3, 1,
                "Park", 100, "Ref") for i in range(10)]
    stats = [(f"P{i}", f"M{i % 10}", "Ada", "Ash", "Forward", 90, i % 2, 0, 2, 1, 30, 80.0, 1, 0, 0)
             for i in range(30)]
    for name, rows, schema in (("incident_reports", incidents, INCIDENT_SCHEMA),
                               ("match_results", matches, MATCH_SCHEMA),
                               ("player_match_stats", stats, PLAYER_STAT_SCHEMA)):
        spark.createDataFrame(rows, schema.struct).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    for name in ("check_rules", "dataset_tags"):
        read_table(spark, sf0001, name).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_gated_refresh_keeps_blocked_reports_and_rebuilds_the_rest(spark, sf0001, tmp_path):
    inputs = _clean_inputs(spark, str(tmp_path / "in"), sf0001)
    store = ReportStore(spark, str(tmp_path / "reports"))
    Refresh(spark, inputs, store).run_all()
    before = {n: store.current_version(n) for n in
              ("critical_incidents", "incident_summary_by_type", "regional_analysis",
               "weekly_team_performance", "weekly_top_scorers", "weekly_player_form")}
    _clean_inputs(spark, inputs, sf0001, bad_severity=True)
    result = {r.dataset: (r.refreshed, r.blocking_rules)
              for r in Refresh(spark, inputs, store).run_gated().collect()}
    for name in ("critical_incidents", "incident_summary_by_type", "regional_analysis"):
        assert result[name] == (False, [4])
        assert store.current_version(name) == before[name]
    for name in ("weekly_team_performance", "weekly_top_scorers", "weekly_player_form"):
        assert result[name] == (True, [])
        assert store.current_version(name) != before[name]


def _tables(store, names):
    return {n: normalized(store.read(n).collect()) for n in names}


def test_stopped_refresh_resumes_to_the_uninterrupted_result(spark, sf0001, tmp_path):
    loaded = dt.datetime(2024, 1, 1)
    clean = ReportStore(spark, str(tmp_path / "clean"))
    expected = normalized(Refresh(spark, sf0001, clean, loaded_at=loaded).run_all().collect())

    store = ReportStore(spark, str(tmp_path / "resumed"))

    def stop(name, attempt):
        if name == "write-weekly_top_scorers":
            raise RuntimeError("stopped")

    first = Refresh(spark, sf0001, store, loaded_at=loaded, max_retries=0, before_step=stop)
    with pytest.raises(StepFailed):
        first.run_all()
    assert not store.exists("weekly_top_scorers") and store.exists("critical_incidents")
    # a write cut off before its commit leaves an unmarked folder that nobody reads
    partial = os.path.join(store.table_folder("weekly_player_form"), "v-999999999999999-partial")
    os.makedirs(partial)
    open(os.path.join(partial, "part-0.parquet"), "w").close()

    resumed = Refresh(spark, sf0001, store, loaded_at=loaded, run_id=first.run_id)
    assert normalized(resumed.run_all().collect()) == expected
    names = ["weekly_player_form", "weekly_top_scorers", "critical_incidents", "quality_report"]
    assert _tables(store, names) == _tables(clean, names)


def test_a_refresh_sums_the_weeks_of_players_once(spark, sf0001, tmp_path, monkeypatch):
    store, read = ReportStore(spark, str(tmp_path)), {}
    write = store.write

    def noted(df, name):
        read[name] = any("player_match_stats" in f for f in df.inputFiles())
        return write(df, name)

    monkeypatch.setattr(store, "write", noted)
    refresh = Refresh(spark, sf0001, store)
    refresh.write_reports(["critical_incidents", "weekly_top_scorers", "weekly_player_form"])
    assert [name for name, reads_lines in read.items() if reads_lines] == ["_player_weeks"]
    assert not store.exists("_player_weeks")
    for name in ("weekly_top_scorers", "weekly_player_form"):
        assert normalized(store.read(name).collect()) == normalized(refresh.data[name].collect())


def test_incremental_weekly_refresh_equals_full_rebuild(spark, sf001, tmp_path):
    matches = read_table(spark, sf001, "match_results")
    store = ReportStore(spark, str(tmp_path))
    write_weekly_team_table(matches, store)
    once = normalized(incremental_weekly_refresh(store, matches, 20).collect())
    twice = normalized(incremental_weekly_refresh(store, matches, 20).collect())
    full = normalized(football.weekly_team_performance(matches).collect())
    assert once == full and twice == full


def test_incremental_refresh_replaces_only_later_weeks(spark, sf001, tmp_path):
    matches = read_table(spark, sf001, "match_results")
    store = ReportStore(spark, str(tmp_path))
    write_weekly_team_table(matches.where("week < 10 OR week IS NULL"), store)
    result = incremental_weekly_refresh(store, matches, 10)
    full = football.weekly_team_performance(matches)
    assert normalized(result.where("week >= 10").collect()) == \
        normalized(full.where("week >= 10").collect())
    assert result.where(F.col("week") < 10).count() == full.where(F.col("week") < 10).count()


def test_a_week_without_matches_leaves_the_stored_report(spark, sf0001, tmp_path):
    matches = read_table(spark, sf0001, "match_results")
    store = ReportStore(spark, str(tmp_path))
    write_weekly_team_table(matches, store)
    result = incremental_weekly_refresh(store, matches.where("week != 25"), 20)
    assert result.where("week = 25").count() == 0
    assert result.where("week = 12").count() == football.weekly_team_performance(matches).where("week = 12").count()


def test_history_grows_by_one_run_and_versions_rise(spark, sf0001, tmp_path):
    inputs = _clean_inputs(spark, str(tmp_path / "in"), sf0001)
    store = ReportStore(spark, str(tmp_path / "reports"))
    first = {tuple(r) for r in record_refresh(Refresh(spark, inputs, store)).collect()}
    both = {tuple(r) for r in record_refresh(Refresh(spark, inputs, store)).collect()}
    second = both - first
    assert first < both and {r[0] for r in first} == {1} and {r[0] for r in second} == {2}
    versions = [{name: version for _, name, _, _, version in run if version} for run in (first, second)]
    assert len(versions[0]) == 6 and all(versions[0][n] < versions[1][n] for n in versions[0])

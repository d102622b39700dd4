"""Order of report tables and invariants that hold on any input."""

from pyspark.sql import functions as F

from scorebook.plans import football, incidents, quality
from scorebook.sources.tables import read_table
from tests.compare import normalized


def _descending(values):
    """Descending with NULL first."""
    key = [(v is None, v) for v in values]
    return all((a[0] and not b[0]) or (a[0] == b[0] and (a[0] or a[1] >= b[1]))
               for a, b in zip(key, key[1:]))


def test_report_jobs_return_rows_in_report_order(spark, sf001):
    rows = incidents.critical_incidents_job(spark, sf001).collect()
    assert _descending([r.incident_date for r in rows])
    for a, b in zip(rows, rows[1:]):
        if a.incident_date == b.incident_date:
            assert _descending([a.impact_score, b.impact_score])
    weekly = football.weekly_team_performance_job(spark, sf001).collect()
    assert _descending([r.week for r in weekly])
    report = quality.quality_report_job(spark, sf001).collect()
    assert [r.rule_id for r in report] == sorted(r.rule_id for r in report)


def test_goal_differences_cancel_and_wins_equal_losses(spark, sf001):
    complete = read_table(spark, sf001, "match_results").where(
        "week IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL")
    totals = football.weekly_team_performance(complete).groupBy("week").agg(
        F.sum("goal_difference").alias("gd"), F.sum("wins").alias("w"), F.sum("losses").alias("l"))
    for r in totals.collect():
        assert r.gd == 0 and r.w == r.l


def test_scorer_keys_are_form_keys(spark, sf001):
    weeks = football.player_weeks(read_table(spark, sf001, "player_match_stats"),
                                  read_table(spark, sf001, "match_results"))
    keys = ["week", "player_name", "team", "position"]
    scorers = football.weekly_top_scorers(weeks).select(*keys)
    form = football.weekly_player_form(weeks).select(*keys)
    assert scorers.exceptAll(form).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    raw = read_table(spark, sf001, "incident_reports")
    once = normalized(incidents.incident_summary_by_type(raw).collect())
    shuffled = normalized(incidents.incident_summary_by_type(raw.repartition(13, "region")).collect())
    assert once == shuffled
    matches = read_table(spark, sf001, "match_results")
    assert normalized(football.weekly_team_performance(matches).collect()) == \
        normalized(football.weekly_team_performance(matches.repartition(5)).collect())

"""Reports on small invented rows that reach the edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorebook.plans import football, incidents, staging
from tests.helpers import d
from tests.helpers import incidents as incident_rows
from tests.helpers import matches as match_rows
from tests.helpers import player_stats as stat_rows


@pytest.fixture(scope="module")
def incident_df(spark):
    # Invented incidents: a critical pair, a lower-case severity, a NULL resolved flag,
    # an unknown type and NULL region.
    return incident_rows(spark, [
        dict(incident_id="I1", incident_date=d("2025-03-01"), incident_type="Malware",
             severity="Critical", impact_score=9.1, resolved=True, resolution_time_hours=10.0,
             region="North", industry="Bank"),
        dict(incident_id="I2", incident_date=d("2025-03-01"), incident_type="Malware",
             severity="Critical", impact_score=9.4, resolved=False, resolution_time_hours=99.0,
             region="North", industry="Bank"),
        dict(incident_id="I3", incident_date=d("2025-03-02"), incident_type="Malware",
             severity="critical", impact_score=2.0, resolved=None, resolution_time_hours=None,
             region="North", industry="Bank"),
        dict(incident_id="I3", incident_date=d("2025-03-03"), incident_type="Malware",
             severity=None, impact_score=2.0, resolved=True, resolution_time_hours=None,
             region="South", industry="Bank"),
        dict(incident_id="I5", incident_date=d("2025-03-04"), incident_type="Worm",
             severity="Low", impact_score=None, resolved=False, resolution_time_hours=None,
             region=None, industry="Shop"),
    ])


def test_critical_incidents_exact_severity_and_order(incident_df):
    rows = (incidents.critical_incidents(staging.stage_incidents(incident_df))
            .orderBy(F.desc_nulls_first("incident_date"), F.desc_nulls_first("impact_score"))
            .collect())
    assert [r.incident_id for r in rows] == ["I2", "I1"]


def test_incident_summary_by_type(incident_df):
    rows = {r.incident_type: r for r in incidents.incident_summary_by_type(incident_df).collect()}
    m = rows["Malware"]
    assert (m.total_incidents, m.resolved_incidents, m.unresolved_incidents) == (4, 2, 1)
    assert m.avg_impact_score == 5.63 and m.avg_resolution_hours == 10.0
    assert (m.first_incident_date, m.last_incident_date) == (d("2025-03-01"), d("2025-03-03"))
    w = rows["Worm"]
    assert (w.total_incidents, w.resolved_incidents, w.unresolved_incidents) == (1, 0, 1)
    assert w.avg_impact_score is None and w.avg_resolution_hours is None


def test_regional_analysis(incident_df):
    rows = {(r.region, r.industry): r for r in incidents.regional_analysis(incident_df).collect()}
    north = rows[("North", "Bank")]
    assert (north.total_incidents, north.avg_impact_score, north.critical_incidents,
            north.resolved_count, north.resolution_rate_pct) == (3, 6.83, 2, 1, 33.33)
    south = rows[("South", "Bank")]
    assert (south.total_incidents, south.avg_impact_score, south.resolution_rate_pct) == (1, 2.0, 100.0)
    shop = rows[(None, "Shop")]
    assert (shop.total_incidents, shop.avg_impact_score, shop.resolution_rate_pct) == (1, None, 0.0)


@pytest.fixture(scope="module")
def match_df(spark):
    # Invented matches: week 1 with a NULL home score, and two cup ties with NULL week.
    return match_rows(spark, [
        dict(match_id="G1", week=1, home_team="Ash", away_team="Birch", home_score=2, away_score=0),
        dict(match_id="G2", week=1, home_team="Birch", away_team="Ash", home_score=1, away_score=1),
        dict(match_id="G3", week=1, home_team="Cedar", away_team="Ash", home_score=None, away_score=3),
        dict(match_id="G4", week=None, home_team="Ash", away_team="Birch", home_score=1, away_score=0),
        dict(match_id="G5", week=None, home_team="Birch", away_team="Ash", home_score=0, away_score=2),
    ])


def test_stage_matches_null_score_is_draw(match_df):
    g3 = staging.stage_matches(match_df).where("match_id = 'G3'").first()
    assert g3.total_goals is None and g3.winner == "Draw" and g3.result_type == "Draw"


def test_weekly_team_performance_null_keys_stay_apart(match_df):
    rows = football.weekly_team_performance(match_df).collect()
    got = sorted(((r.week if r.week is not None else -1), r.team, r.total_matches, r.wins, r.draws,
                  r.losses, r.win_percentage, r.goals_scored, r.goals_conceded, r.goal_difference,
                  r.points, r.points_per_game) for r in rows)
    assert got == sorted([
        (-1, "Ash", 1, 1, 0, 0, 100.0, 2, 0, 2, 3, 3.0),
        (-1, "Ash", 1, 1, 0, 0, 100.0, 1, 0, 1, 3, 3.0),
        (-1, "Birch", 1, 0, 0, 1, 0.0, 0, 1, -1, 0, 0.0),
        (-1, "Birch", 1, 0, 0, 1, 0.0, 0, 2, -2, 0, 0.0),
        (1, "Ash", 3, 1, 1, 0, 33.33, 6, 1, 5, 4, 1.33),
        (1, "Birch", 2, 0, 1, 1, 0.0, 1, 3, -2, 1, 0.5),
        (1, "Cedar", 1, 0, 0, 0, 0.0, 0, 3, -3, 0, 0.0),
    ])


@pytest.fixture(scope="module")
def stat_df(spark):
    # Invented player lines: two rows for one player in one match, a NULL goal count,
    # a line with no shots and an orphan match id.
    cols = ["player_stat_id", "match_id", "player_name", "goals", "assists", "shots",
            "shots_on_target", "passes_completed", "pass_accuracy", "tackles",
            "yellow_cards", "red_cards"]
    data = [
        ("L1", "G1", "Ada", 1, 0, 3, 1, 31, 80.1, 1, 0, 0),
        ("L2", "G2", "Ada", 0, 1, 0, 0, 20, 80.2, 0, 1, 0),
        ("L3", "G1", "Bo", 2, 1, 4, 3, 5, 70.0, 0, 0, 1),
        ("L4", "G1", "Bo", 2, 0, 4, 3, 5, 70.0, 0, 0, 0),
        ("L5", "G2", "Cy", 0, 0, 0, 0, 2, 10.1, 0, 11, 1),
        ("L6", "G1", "Di", None, 0, 2, 1, 5, 50.0, 0, 0, 0),
        ("L7", "G9", "Ed", 1, 0, 1, 1, 5, 50.0, 0, 0, 0),
    ]
    return stat_rows(spark, [dict(zip(cols, row)) for row in data])


def test_weekly_player_form_edges(stat_df, match_df):
    weeks = football.player_weeks(staging.stage_player_stats(stat_df), match_df)
    rows = {r.player_name: r for r in football.weekly_player_form(weeks).collect()}
    assert "Ed" not in rows
    di, bo, ada, cy = rows["Di"], rows["Bo"], rows["Ada"], rows["Cy"]
    assert (di.appearances, di.shot_accuracy_pct, di.passes_per_game, di.pass_accuracy) == (1, 50.0, 5.0, 50.0)
    assert di.performance_score is None and di.form_rating is None
    assert di.form_category == "Below Average"
    assert (bo.appearances, bo.shot_accuracy_pct, bo.passes_per_game, bo.pass_accuracy,
            bo.performance_score, bo.form_rating, bo.form_category) == (1, 75.0, 10.0, 70.0, 74.0, 10.0, "Excellent")
    assert (ada.appearances, ada.shot_accuracy_pct, ada.passes_per_game, ada.pass_accuracy,
            ada.performance_score, ada.form_rating, ada.form_category) == (2, 33.3, 25.5, 80.2, 55.58, 7.2, "Very Good")
    assert (cy.shot_accuracy_pct, cy.passes_per_game, cy.pass_accuracy, cy.performance_score,
            cy.form_rating, cy.form_category) == (None, 2.0, 10.1, -69.95, 0.0, "Below Average")


def test_weekly_top_scorers_edges(stat_df, match_df):
    weeks = football.player_weeks(staging.stage_player_stats(stat_df), match_df)
    rows = (football.weekly_top_scorers(weeks)
            .orderBy(F.desc_nulls_first("week"), F.desc_nulls_first("goals"), F.desc_nulls_first("assists"))
            .collect())
    assert [r.player_name for r in rows] == ["Bo", "Ada"]
    ada = rows[1]
    assert ada.avg_shot_accuracy == 16.67 and ada.matches_played == 2 and ada.goal_involvements == 2


def test_stage_player_stats_shot_accuracy(stat_df):
    rows = {r.player_stat_id: r for r in staging.stage_player_stats(stat_df).collect()}
    assert rows["L1"].shot_accuracy == 33.33 and rows["L2"].shot_accuracy == 0.0
    assert rows["L6"].goal_involvement is None


def test_rounding_is_half_away_from_zero(spark):
    from scorebook.functions import ratio_sql
    row = spark.range(1).selectExpr(ratio_sql("23", "40", 2) + " AS a", ratio_sql("-1", "8", 2) + " AS b").first()
    assert row.a == 0.58 and row.b == -0.13
    assert Decimal("0.575").quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") == Decimal("0.58")

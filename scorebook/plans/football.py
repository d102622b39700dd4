"""Football reports: weekly team results, weekly scorers and weekly player form.

Weeks are round numbers within a season and seasons are not separated, so
equal week numbers of different seasons fall into one group; filter the
matches first to report one season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import (
    band_sql, clamp_sql, exact_mean_decimal_sql, exact_mean_sql, percentage_or_zero_sql,
    percentage_sql, ratio_sql, round_sql,
)
from scorebook.plans.common import descending, write_report
from scorebook.plans.staging import staged

PLAYER_KEYS = ["week", "player_name", "team", "position"]

# Report sort keys, each descending with NULLs first.
TEAM_ORDER = ("week", "points", "goal_difference")
SCORER_ORDER = ("week", "goals", "assists")
FORM_ORDER = ("week", "performance_score")

# Form bands by rounded rating, highest first; anything lower (or NULL) is 'Below Average'.
FORM_BANDS = [(8, "Excellent"), (7, "Very Good"), (6, "Good"), (5, "Average")]
FORM_DEFAULT = "Below Average"

# One record per match side: (side, team, own score, opposing score).
SIDES_SQL = ("inline(array("
             "named_struct('side', 'home', 'team', home_team, 'own', home_score, 'other', away_score), "
             "named_struct('side', 'away', 'team', away_team, 'own', away_score, 'other', home_score)))")


def side_records(matches: DataFrame, *extra: str) -> DataFrame:
    """One record per match side: (side, team, own, other) plus ``extra`` match columns."""
    return matches.selectExpr(*extra, SIDES_SQL)


def weekly_team_performance(matches: DataFrame) -> DataFrame:
    """Per week and team, home and away records combined.

    The home and away records of a (week, team) merge into one group only when
    both keys are non-NULL; a NULL-keyed home group and away group stay apart.
    That is one aggregation keyed by (week, team, side-if-any-key-is-NULL),
    with no join between separately aggregated sides.
    """
    grouped = (side_records(matches, "week")
               .groupBy("week", "team", F.expr(
                   "CASE WHEN week IS NULL OR team IS NULL THEN side END AS null_key_side"))
               .agg(*map(F.expr, [
                   "count(1) AS total_matches",
                   "count_if(own > other) AS wins",
                   "count_if(own = other) AS draws",
                   "count_if(own < other) AS losses",
                   "CAST(coalesce(sum(own), 0) AS BIGINT) AS goals_scored",
                   "CAST(coalesce(sum(other), 0) AS BIGINT) AS goals_conceded"])))
    return grouped.selectExpr(
        "week", "team", "total_matches", "wins", "draws", "losses",
        percentage_sql("wins", "total_matches", 2) + " AS win_percentage",
        "goals_scored", "goals_conceded",
        "goals_scored - goals_conceded AS goal_difference",
        "3 * wins + draws AS points",
        ratio_sql("3 * wins + draws", "total_matches", 2) + " AS points_per_game",
    )


def player_weeks(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Player lines joined to their matches' week and summed per (week, player).

    Lines whose match is unknown drop; a match id listed twice counts its lines
    twice. A player is (player_name, team, position). One aggregate feeds both
    the weekly scorers and the weekly form report.
    """
    lines = stats.join(matches.select("match_id", "week"), "match_id", "inner")
    row_accuracy = percentage_or_zero_sql("shots_on_target", "shots", 2)
    sums = [f"sum({c}) AS {c}" for c in (
        "minutes_played", "goals", "assists", "shots", "shots_on_target",
        "passes_completed", "tackles", "yellow_cards", "red_cards")]
    return (lines
            .groupBy(*PLAYER_KEYS)
            .agg(*map(F.expr, [
                "count(DISTINCT match_id) AS appearances",
                *sums,
                "sum(goals + assists) AS involvements",
                exact_mean_sql(row_accuracy, 2) + " AS avg_shot_accuracy",
                f"CAST({exact_mean_decimal_sql('pass_accuracy')} AS DECIMAL(30,12)) AS pass_mean"])))


def weekly_top_scorers(weeks: DataFrame) -> DataFrame:
    """Weekly totals and per-game rates of every player whose weekly goals are above 0."""
    return (weeks
            .where("goals > 0")
            .selectExpr(*PLAYER_KEYS,
                        "appearances AS matches_played",
                        "minutes_played AS total_minutes",
                        "goals", "assists",
                        "involvements AS goal_involvements",
                        ratio_sql("goals", "appearances", 2) + " AS goals_per_game",
                        ratio_sql("involvements", "appearances", 2) + " AS involvements_per_game",
                        "shots", "shots_on_target", "avg_shot_accuracy",
                        round_sql("pass_mean", 2) + " AS avg_pass_accuracy"))


def _dec(c: str) -> str:
    return f"CAST({c} AS DECIMAL(20,0))"


# Weighted weekly score; NULL when any term is NULL.
PERFORMANCE_SCORE_SQL = (
    f"{_dec('goals')} * 10 + {_dec('assists')} * 7 + {_dec('shots_on_target')} * 2"
    f" + {_dec('tackles')} * 1.5BD + pass_mean * 0.5BD"
    f" - {_dec('yellow_cards')} * 5 - {_dec('red_cards')} * 20")

# 0-10 rating from goals, assists, shots on target and yellow cards (red cards do not count).
FORM_RATING_SQL = clamp_sql(
    f"5 + {_dec('goals')} * 1.5BD + {_dec('assists')} + {_dec('shots_on_target')} * 0.2BD"
    f" - {_dec('yellow_cards')} * 0.5BD", 0, 10)


def weekly_player_form(weeks: DataFrame) -> DataFrame:
    """Weekly form per player: sums, per-game rates, score, rating and band."""
    return (weeks
            .selectExpr(*PLAYER_KEYS, "appearances",
                        "minutes_played AS minutes",
                        "goals", "assists",
                        ratio_sql("goals + assists", "appearances", 2) + " AS contribution_per_game",
                        "shots", "shots_on_target",
                        percentage_sql("shots_on_target", "shots", 1) + " AS shot_accuracy_pct",
                        ratio_sql("passes_completed", "appearances", 1) + " AS passes_per_game",
                        round_sql("pass_mean", 1) + " AS pass_accuracy",
                        "tackles", "yellow_cards", "red_cards",
                        round_sql(PERFORMANCE_SCORE_SQL, 2) + " AS performance_score",
                        round_sql(FORM_RATING_SQL, 1) + " AS form_rating")
            .selectExpr("*", band_sql("form_rating", FORM_BANDS, FORM_DEFAULT) + " AS form_category"))


def _player_weeks(spark: SparkSession, root: str) -> DataFrame:
    return player_weeks(staged(spark, root, "stage_player_stats"),
                        staged(spark, root, "stage_matches"))


def weekly_team_performance_job(spark: SparkSession, root: str) -> DataFrame:
    df = weekly_team_performance(staged(spark, root, "stage_matches"))
    return write_report(spark, df, "weekly_team_performance", descending(TEAM_ORDER))


def weekly_top_scorers_job(spark: SparkSession, root: str) -> DataFrame:
    df = weekly_top_scorers(_player_weeks(spark, root))
    return write_report(spark, df, "weekly_top_scorers", descending(SCORER_ORDER))


def weekly_player_form_job(spark: SparkSession, root: str) -> DataFrame:
    df = weekly_player_form(_player_weeks(spark, root))
    return write_report(spark, df, "weekly_player_form", descending(FORM_ORDER))

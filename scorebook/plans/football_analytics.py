"""Football analytics beyond the three weekly reports.

Team-level windows (standings, rolling form) are keyed by team or by
(season, week), whose sizes follow the league schedule rather than the data
volume. Player-level work is aggregated first and windowed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import (
    exact_mean_decimal_sql, exact_mean_sql, percentage_sql, points_sql, ratio_sql, round_sql,
)
from scorebook.plans.football import player_weeks, side_records, weekly_player_form, weekly_top_scorers
from scorebook.sources.tables import MATCHES, PLAYER_STATS, read_table

PLAYER = ["player_name", "team", "position"]
TOP_SCORERS_PER_WEEK = 10
ROLLING_MATCHES = 5
MIN_CONSISTENCY_WEEKS = 3


def _agg(df, *keys, exprs: list[str]):
    return df.groupBy(*keys).agg(*map(F.expr, exprs))


def weekly_scorer_rank(scorers: DataFrame, k: int = TOP_SCORERS_PER_WEEK) -> DataFrame:
    """Scorers whose weekly rank by goals (1 + players with strictly more) is at most ``k``.

    Ranks come from a small table of (week, goals) counts, so no window has to
    sort a whole week's scorers; the rank is joined back by (week, goals).
    """
    counts = _agg(scorers, "week", "goals", exprs=["count(1) AS n"])
    ranks = counts.selectExpr(
        "week AS rank_week", "goals AS rank_goals",
        "CAST(coalesce(sum(n) OVER (PARTITION BY week ORDER BY goals DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS INT) AS scorer_rank")
    on = F.expr("week <=> rank_week AND goals = rank_goals")
    return (scorers.join(ranks, on, "inner")
            .where(f"scorer_rank <= {k}")
            .select("week", "player_name", "team", "position", "goals", "assists",
                    "matches_played", "scorer_rank"))


def score_reconciliation(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Match sides whose score differs from the goals on their players' lines."""
    sides = (side_records(matches, "match_id")
             .where("own IS NOT NULL")
             .selectExpr("match_id", "side", "team", "own AS team_score")
             .distinct())
    lines = _agg(stats, "match_id", "team", exprs=[
        "CAST(coalesce(sum(goals), 0) AS BIGINT) AS player_goals", "count(1) AS player_rows"])
    return (sides.join(lines, ["match_id", "team"], "inner")
            .where("player_goals != team_score")
            .select("match_id", "side", "team", "team_score", "player_goals", "player_rows"))


def duplicate_player_lines(stats: DataFrame) -> DataFrame:
    """Players recorded more than once in one match, and whether the copies agree."""
    keys = ["match_id", *PLAYER]
    others = ", ".join(c for c in stats.columns if c not in keys and c != "player_stat_id")
    return (_agg(stats, *keys, exprs=[
                "count(1) AS lines", "count(DISTINCT player_stat_id) AS distinct_ids",
                f"min(struct({others})) AS lo", f"max(struct({others})) AS hi"])
            .where("lines > 1")
            .selectExpr(*keys, "lines", "distinct_ids", "lo <=> hi AS identical"))


def form_category_changes(form: DataFrame) -> DataFrame:
    """Moves between form bands from one listed week of a player to the next."""
    window = "OVER (PARTITION BY player_name, team, position ORDER BY week)"
    return (form.where("week IS NOT NULL")
            .selectExpr(*PLAYER, "week", "form_category",
                        f"lag(week) {window} AS previous_week",
                        f"lag(form_category) {window} AS previous_category")
            .where("previous_week IS NOT NULL AND NOT (form_category <=> previous_category)")
            .select(*PLAYER, "week", "previous_week", "previous_category", "form_category"))


def player_consistency(form: DataFrame, min_weeks: int = MIN_CONSISTENCY_WEEKS) -> DataFrame:
    """Weeks, mean weekly performance score and its sample deviation per player."""
    score = "CAST(performance_score AS DECIMAL(14,4))"
    per = (_agg(form.where("performance_score IS NOT NULL"), *PLAYER, exprs=[
               "count(1) AS weeks",
               exact_mean_decimal_sql("performance_score") + " AS mean",
               f"sum({score}) AS s", f"sum({score} * {score}) AS ss"])
           .where(f"weeks >= {min_weeks}"))
    variance = ("try_divide(ss - s * s / CAST(weeks AS DECIMAL(20,0)), "
                "CAST(weeks AS DECIMAL(20,0)) - 1)")
    return per.selectExpr(*PLAYER, "weeks", round_sql("mean", 2) + " AS mean_score",
                          f"round(sqrt(CAST({variance} AS DOUBLE)), 2) AS score_stddev")


def player_team_moves(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Players seen with more than one team, with dates and appearances per team."""
    dated = matches.where("match_date IS NOT NULL").select("match_id", "match_date")
    per_team = _agg(stats.where("player_name IS NOT NULL AND team IS NOT NULL")
                    .join(dated, "match_id", "inner"), "player_name", "team", exprs=[
                        "min(match_date) AS first_match_date", "max(match_date) AS last_match_date",
                        "count(DISTINCT match_id) AS appearances"])
    return (per_team.selectExpr("*", "count(1) OVER (PARTITION BY player_name) AS teams")
            .where("teams >= 2").drop("teams"))


def _team_results(matches: DataFrame, *keys: str) -> DataFrame:
    """One row per match side with both scores known: points, goals for and against."""
    scored = matches.where("home_score IS NOT NULL AND away_score IS NOT NULL")
    return side_records(scored, *keys).selectExpr("*", points_sql("own", "other") + " AS points")


# Within a date: match id, then home before away; repeated rows of one side are
# interchangeable and are taken in score order, so the result is the same on every run.
SIDE_ORDER = "match_id, CASE WHEN side = 'home' THEN 0 ELSE 1 END, own, other"


def team_sequence(results: DataFrame, measures: list[str]) -> DataFrame:
    """Each appearance's 1-based position in its team's order and running totals.

    Order is match_date, then ``SIDE_ORDER``. Adds ``ord`` and
    ``<measure>_total`` (sum up to and including the appearance). No window
    holds a whole team: totals per (team, date) get running sums over the
    team's dates (at most one row per calendar day), and the appearances of one
    team on one date are numbered inside that small group.
    """
    before = ("OVER (PARTITION BY team ORDER BY match_date "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    days = (_agg(results, "team", "match_date", exprs=[
                "count(1) AS day_n", *[f"sum({m}) AS day_{m}" for m in measures]])
            .selectExpr("team", "match_date", f"coalesce(sum(day_n) {before}, 0) AS n_before",
                        *[f"coalesce(sum(day_{m}) {before}, 0) AS {m}_before" for m in measures]))
    within = (f"OVER (PARTITION BY team, match_date ORDER BY {SIDE_ORDER} "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return (results.join(days, ["team", "match_date"])
            .selectExpr(*results.columns, f"n_before + count(1) {within} AS ord",
                        *[f"{m}_before + sum({m}) {within} AS {m}_total" for m in measures]))


def season_standings(matches: DataFrame) -> DataFrame:
    """League table after every week of each season, positions shared on full ties."""
    results = _team_results(matches.where("season IS NOT NULL AND week IS NOT NULL"),
                            "season", "week")
    weekly = _agg(results, "season", "team", "week", exprs=[
        "count(1) AS w_played", "sum(points) AS w_points", "sum(own) AS w_for",
        "sum(other) AS w_against"])
    last_week = _agg(results, "season", exprs=["max(week) AS last_week"])
    spans = (_agg(weekly, "season", "team", exprs=["min(week) AS first_week"])
             .join(last_week, "season")
             .selectExpr("season", "team", "explode(sequence(first_week, last_week)) AS week"))
    filled = spans.join(weekly, ["season", "team", "week"], "left")
    to_date = ("OVER (PARTITION BY season, team ORDER BY week "
               "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    table = filled.selectExpr(
        "season", "week", "team",
        f"sum(coalesce(w_played, 0)) {to_date} AS played",
        f"sum(coalesce(w_points, 0)) {to_date} AS points",
        f"CAST(sum(coalesce(w_for, 0)) {to_date} AS BIGINT) AS goals_for",
        f"CAST(sum(coalesce(w_against, 0)) {to_date} AS BIGINT) AS goals_against")
    table = table.selectExpr("*", "goals_for - goals_against AS goal_difference")
    # Position = 1 + teams strictly ahead, from counts per distinct standing; that
    # table is bounded by the range of points and goals, not by the number of teams.
    keys = ["season", "week", "points", "goal_difference", "goals_for"]
    ahead = ("OVER (PARTITION BY season, week ORDER BY points DESC, goal_difference DESC, "
             "goals_for DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    positions = _agg(table, *keys, exprs=["count(1) AS n"]).selectExpr(
        *keys, f"CAST(coalesce(sum(n) {ahead}, 0) + 1 AS INT) AS position")
    return table.join(positions, keys).select(
        "season", "week", "team", "played", "points", "goals_for", "goals_against",
        "goal_difference", "position")


def rolling_team_form(matches: DataFrame, window: int = ROLLING_MATCHES) -> DataFrame:
    """Points over each appearance and the team's ``window - 1`` previous ones.

    The window sum is the difference of running totals at this appearance and
    ``window`` appearances earlier, found by an equi-join on (team, position),
    so no task has to hold a whole team's history.
    """
    results = _team_results(matches.where("match_date IS NOT NULL"), "match_id", "match_date")
    seq = team_sequence(results, ["points"])
    earlier = seq.selectExpr("team AS e_team", f"ord + {window} AS e_ord", "points_total AS e_total")
    return (seq.join(earlier, F.expr("team = e_team AND ord = e_ord"), "left")
            .selectExpr("team", "match_id", "match_date", "CAST(points AS INT) AS points",
                        "CAST(points_total - coalesce(e_total, 0) AS BIGINT) AS points_last5",
                        f"CAST(least(ord, {window}) AS INT) AS matches_in_window"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record between each pair of teams, from either side's view."""
    rows = matches.where("home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL "
                         "AND away_score IS NOT NULL AND home_team != away_team")
    pairs = rows.selectExpr(
        "least(home_team, away_team) AS team_a", "greatest(home_team, away_team) AS team_b",
        "CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga",
        "CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb")
    return _agg(pairs, "team_a", "team_b", exprs=[
        "count(1) AS meetings", "count_if(ga > gb) AS team_a_wins",
        "count_if(gb > ga) AS team_b_wins", "count_if(ga = gb) AS draws",
        "CAST(sum(ga) AS BIGINT) AS team_a_goals", "CAST(sum(gb) AS BIGINT) AS team_b_goals"])


def home_advantage_by_season(matches: DataFrame) -> DataFrame:
    """Per season: shares of home wins, away wins and draws, and mean goals per side."""
    per = _agg(matches.where("home_score IS NOT NULL AND away_score IS NOT NULL"), "season", exprs=[
        "count(1) AS matches", "count_if(home_score > away_score) AS hw",
        "count_if(away_score > home_score) AS aw", "count_if(home_score = away_score) AS dr",
        exact_mean_sql("home_score", 2) + " AS avg_home_goals",
        exact_mean_sql("away_score", 2) + " AS avg_away_goals"])
    return per.selectExpr("season", "matches",
                          percentage_sql("hw", "matches", 2) + " AS home_win_pct",
                          percentage_sql("aw", "matches", 2) + " AS away_win_pct",
                          percentage_sql("dr", "matches", 2) + " AS draw_pct",
                          "avg_home_goals", "avg_away_goals")


def referee_discipline(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Matches officiated and cards per match for every referee.

    Card counts are summed per match before the join, so the join moves one
    row per match rather than one per player line.
    """
    cards = _agg(stats, "match_id", exprs=["sum(yellow_cards) AS y", "sum(red_cards) AS r"])
    officiated = matches.where("referee IS NOT NULL").select("match_id", "referee")
    per = _agg(officiated.join(cards, "match_id", "left"), "referee", exprs=[
        "count(DISTINCT match_id) AS matches",
        "CAST(coalesce(sum(y), 0) AS BIGINT) AS yellow_cards",
        "CAST(coalesce(sum(r), 0) AS BIGINT) AS red_cards"])
    return per.selectExpr("referee", "matches", "yellow_cards", "red_cards",
                          ratio_sql("yellow_cards", "matches", 2) + " AS yellows_per_match",
                          ratio_sql("red_cards", "matches", 2) + " AS reds_per_match")


def attendance_by_stadium(matches: DataFrame) -> DataFrame:
    """Per (stadium, season): matches, mean and top attendance, closed-door matches."""
    return _agg(matches, "stadium", "season", exprs=[
        "count(1) AS matches", exact_mean_sql("attendance", 2) + " AS avg_attendance",
        "max(attendance) AS max_attendance", "count_if(attendance = 0) AS closed_door_matches"])


def player_season_totals(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Season totals per player, with goals per 90 minutes."""
    totals = ["minutes_played", "goals", "assists", "yellow_cards", "red_cards"]
    per = _agg(stats.join(matches.select("match_id", "season"), "match_id", "inner"),
               "season", *PLAYER, exprs=[
                   "count(DISTINCT match_id) AS appearances",
                   *[f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in totals]])
    return per.selectExpr("season", *PLAYER, "appearances", "minutes_played AS minutes",
                          "goals", "assists", "yellow_cards", "red_cards",
                          ratio_sql("goals * 90", "minutes_played", 2) + " AS goals_per_90")


def team_discipline_by_season(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Cards per team and season from player lines: matches with lines, cards and cards per match.

    Player lines pair with every match row of equal id (repeats multiply);
    lines without a team or a known match drop.
    """
    lines = stats.where("team IS NOT NULL").join(matches.select("match_id", "season"), "match_id")
    per = _agg(lines, "season", "team", exprs=[
        "count(DISTINCT match_id) AS matches",
        "CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards",
        "CAST(coalesce(sum(red_cards), 0) AS BIGINT) AS red_cards"])
    return per.selectExpr("season", "team", "matches", "yellow_cards", "red_cards",
                          ratio_sql("yellow_cards", "matches", 2) + " AS yellows_per_match",
                          ratio_sql("red_cards", "matches", 2) + " AS reds_per_match")


WORKLOAD_MATCHES = 2


def player_weekly_workload(stats: DataFrame, matches: DataFrame,
                           heavy_matches: int = WORKLOAD_MATCHES) -> DataFrame:
    """Matches and minutes per player in each calendar week (Monday start) of match dates.

    ``congested`` marks weeks with at least ``heavy_matches`` distinct matches,
    a workload signal for squad rotation.
    """
    dated = matches.where("match_date IS NOT NULL").selectExpr(
        "match_id", "date_sub(match_date, (dayofweek(match_date) + 5) % 7) AS week_start")
    lines = stats.where("player_name IS NOT NULL").join(dated, "match_id")
    per = _agg(lines, "player_name", "team", "position", "week_start", exprs=[
        "count(DISTINCT match_id) AS matches",
        "CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes"])
    return per.selectExpr("*", f"matches >= {heavy_matches} AS congested")


def _matches(spark, root):
    return read_table(spark, root, MATCHES)


def _stats(spark, root):
    return read_table(spark, root, PLAYER_STATS)


def _weeks(spark, root):
    return player_weeks(_stats(spark, root), _matches(spark, root))


def weekly_scorer_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_scorer_rank(weekly_top_scorers(_weeks(spark, root)))


def score_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return score_reconciliation(_matches(spark, root), _stats(spark, root))


def duplicate_player_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_player_lines(_stats(spark, root))


def form_category_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return form_category_changes(weekly_player_form(_weeks(spark, root)))


def player_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return player_consistency(weekly_player_form(_weeks(spark, root)))


def player_team_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return player_team_moves(_stats(spark, root), _matches(spark, root))


def season_standings_job(spark: SparkSession, root: str) -> DataFrame:
    return season_standings(_matches(spark, root))


def rolling_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_team_form(_matches(spark, root))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(_matches(spark, root))


def home_advantage_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return home_advantage_by_season(_matches(spark, root))


def referee_discipline_job(spark: SparkSession, root: str) -> DataFrame:
    return referee_discipline(_matches(spark, root), _stats(spark, root))


def attendance_by_stadium_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_by_stadium(_matches(spark, root))


def team_discipline_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return team_discipline_by_season(_stats(spark, root), _matches(spark, root))


def player_weekly_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return player_weekly_workload(_stats(spark, root), _matches(spark, root))


def player_season_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return player_season_totals(_stats(spark, root), _matches(spark, root))

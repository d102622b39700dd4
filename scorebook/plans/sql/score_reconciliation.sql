-- Match sides whose score differs from the goals on their players' lines.
WITH sides AS (
    SELECT DISTINCT match_id, 'home' AS side, home_team AS team, home_score AS team_score
    FROM match_results WHERE home_score IS NOT NULL
    UNION
    SELECT DISTINCT match_id, 'away', away_team, away_score FROM match_results WHERE away_score IS NOT NULL
), lines AS (
    SELECT match_id, team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS player_goals, count(*) AS player_rows
    FROM player_match_stats GROUP BY match_id, team
)
SELECT s.match_id, s.side, s.team, s.team_score, l.player_goals, l.player_rows
FROM sides s JOIN lines l ON s.match_id = l.match_id AND s.team = l.team
WHERE l.player_goals <> s.team_score

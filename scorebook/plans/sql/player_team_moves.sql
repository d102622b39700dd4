-- Players seen with at least two teams, per team: dates and distinct matches.
WITH p AS (
    SELECT s.player_name, s.team, m.match_date, s.match_id
    FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
    WHERE s.player_name IS NOT NULL AND s.team IS NOT NULL AND m.match_date IS NOT NULL
), movers AS (
    SELECT player_name FROM p GROUP BY player_name HAVING count(DISTINCT team) >= 2
)
SELECT player_name, team, min(match_date) AS first_match_date, max(match_date) AS last_match_date,
       count(DISTINCT match_id) AS appearances
FROM p WHERE player_name IN (SELECT player_name FROM movers)
GROUP BY player_name, team

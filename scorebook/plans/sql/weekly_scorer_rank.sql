-- Top ten scorers per week (NULL week its own week); rank = 1 + scorers with strictly more goals.
WITH j AS (
    SELECT s.*, m.week FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
), g AS (
    SELECT week, player_name, team, position, CAST(sum(goals) AS BIGINT) AS goals,
           CAST(sum(assists) AS BIGINT) AS assists, count(DISTINCT match_id) AS matches_played
    FROM j GROUP BY week, player_name, team, position HAVING sum(goals) > 0
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY week ORDER BY goals DESC) AS INTEGER) AS scorer_rank FROM g
)
SELECT week, player_name, team, position, goals, assists, matches_played, scorer_rank
FROM r WHERE scorer_rank <= 10

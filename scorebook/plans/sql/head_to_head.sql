-- All-time record between each pair of teams, team_a the lesser name.
WITH m AS (
    SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
           CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga,
           CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb
    FROM match_results
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL
      AND away_score IS NOT NULL AND home_team <> away_team
)
SELECT team_a, team_b, count(*) AS meetings,
       count(CASE WHEN ga > gb THEN 1 END) AS team_a_wins,
       count(CASE WHEN gb > ga THEN 1 END) AS team_b_wins,
       count(CASE WHEN ga = gb THEN 1 END) AS draws,
       CAST(sum(ga) AS BIGINT) AS team_a_goals, CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM m GROUP BY team_a, team_b

-- Season totals per player, with goals per 90 minutes.
WITH t AS (
    SELECT m.season, s.player_name, s.team, s.position, count(DISTINCT s.match_id) AS appearances,
           CAST(coalesce(sum(s.minutes_played), 0) AS BIGINT) AS minutes,
           CAST(coalesce(sum(s.goals), 0) AS BIGINT) AS goals,
           CAST(coalesce(sum(s.assists), 0) AS BIGINT) AS assists,
           CAST(coalesce(sum(s.yellow_cards), 0) AS BIGINT) AS yellow_cards,
           CAST(coalesce(sum(s.red_cards), 0) AS BIGINT) AS red_cards
    FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
    GROUP BY m.season, s.player_name, s.team, s.position
)
SELECT season, player_name, team, position, appearances, minutes, goals, assists, yellow_cards, red_cards,
       CASE WHEN minutes <> 0 THEN CAST(sign(goals) * sign(minutes) * ((2 * 100 * 90 * abs(goals) + abs(minutes)) // (2 * abs(minutes))) AS DOUBLE) / 100 END AS goals_per_90
FROM t

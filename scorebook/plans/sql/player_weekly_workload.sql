-- Matches and minutes per player per calendar week (Monday start); two or more matches is congested.
SELECT s.player_name, s.team, s.position, CAST(date_trunc('week', m.match_date) AS DATE) AS week_start,
       count(DISTINCT s.match_id) AS matches,
       CAST(coalesce(sum(s.minutes_played), 0) AS BIGINT) AS minutes,
       count(DISTINCT s.match_id) >= 2 AS congested
FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
WHERE s.player_name IS NOT NULL AND m.match_date IS NOT NULL
GROUP BY s.player_name, s.team, s.position, CAST(date_trunc('week', m.match_date) AS DATE)

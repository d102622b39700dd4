-- Cards per team and season over player lines paired with their match rows.
WITH t AS (
    SELECT m.season, s.team, count(DISTINCT s.match_id) AS matches,
           CAST(coalesce(sum(s.yellow_cards), 0) AS BIGINT) AS yellow_cards,
           CAST(coalesce(sum(s.red_cards), 0) AS BIGINT) AS red_cards
    FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
    WHERE s.team IS NOT NULL
    GROUP BY m.season, s.team
)
SELECT season, team, matches, yellow_cards, red_cards,
       CAST(sign(yellow_cards) * ((200 * abs(yellow_cards) + matches) // (2 * matches)) AS DOUBLE) / 100 AS yellows_per_match,
       CAST(sign(red_cards) * ((200 * abs(red_cards) + matches) // (2 * matches)) AS DOUBLE) / 100 AS reds_per_match
FROM t

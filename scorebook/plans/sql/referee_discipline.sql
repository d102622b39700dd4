-- Cards per referee over paired player lines (repeated match rows multiply).
WITH m AS (SELECT match_id, referee FROM match_results WHERE referee IS NOT NULL),
t AS (
    SELECT m.referee, count(DISTINCT m.match_id) AS matches,
           CAST(coalesce(sum(s.yellow_cards), 0) AS BIGINT) AS yellow_cards,
           CAST(coalesce(sum(s.red_cards), 0) AS BIGINT) AS red_cards
    FROM m LEFT JOIN player_match_stats s ON s.match_id = m.match_id
    GROUP BY m.referee
)
SELECT referee, matches, yellow_cards, red_cards,
       CAST(sign(yellow_cards) * ((200 * abs(yellow_cards) + matches) // (2 * matches)) AS DOUBLE) / 100 AS yellows_per_match,
       CAST(sign(red_cards) * ((200 * abs(red_cards) + matches) // (2 * matches)) AS DOUBLE) / 100 AS reds_per_match
FROM t

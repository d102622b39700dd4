-- Per season: outcome shares and mean goals per side, exact and rounded half away from zero.
WITH t AS (
    SELECT season, count(*) AS n,
           count(CASE WHEN home_score > away_score THEN 1 END) AS hw,
           count(CASE WHEN away_score > home_score THEN 1 END) AS aw,
           count(CASE WHEN home_score = away_score THEN 1 END) AS dr,
           sum(home_score) AS hg, sum(away_score) AS ag
    FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    GROUP BY season
)
SELECT season, n AS matches,
       CAST((200 * 100 * hw + n) // (2 * n) AS DOUBLE) / 100 AS home_win_pct,
       CAST((200 * 100 * aw + n) // (2 * n) AS DOUBLE) / 100 AS away_win_pct,
       CAST((200 * 100 * dr + n) // (2 * n) AS DOUBLE) / 100 AS draw_pct,
       CAST(sign(hg) * ((200 * abs(hg) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_home_goals,
       CAST(sign(ag) * ((200 * abs(ag) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_away_goals
FROM t

-- Points over each appearance and the team's four previous appearances; repeated rows of
-- one side are taken in score order.
WITH rows AS (
    SELECT * FROM match_results
    WHERE match_date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
), app AS (
    SELECT home_team AS team, match_id, match_date, 0 AS side, home_score AS own, away_score AS other,
           CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS points
    FROM rows
    UNION ALL
    SELECT away_team, match_id, match_date, 1, away_score, home_score,
           CASE WHEN away_score > home_score THEN 3 WHEN away_score = home_score THEN 1 ELSE 0 END
    FROM rows
)
SELECT team, match_id, match_date, CAST(points AS INTEGER) AS points,
       CAST(sum(points) OVER w AS BIGINT) AS points_last5,
       CAST(count(*) OVER w AS INTEGER) AS matches_in_window
FROM app
WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id, side, own, other ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)

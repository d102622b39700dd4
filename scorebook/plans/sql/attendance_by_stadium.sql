-- Crowds per (stadium, season): matches, exact mean and top attendance, closed-door matches.
WITH t AS (
    SELECT stadium, season, count(*) AS matches, sum(attendance) AS s, count(attendance) AS n,
           max(attendance) AS max_attendance, count(CASE WHEN attendance = 0 THEN 1 END) AS closed_door_matches
    FROM match_results GROUP BY stadium, season
)
SELECT stadium, season, matches,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_attendance,
       max_attendance, closed_door_matches
FROM t

-- League table after every week of each season; position = 1 + teams strictly ahead.
WITH rows AS (
    SELECT * FROM match_results
    WHERE season IS NOT NULL AND week IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
), res AS (
    SELECT season, week, home_team AS team, home_score AS gf, away_score AS ga FROM rows
    UNION ALL
    SELECT season, week, away_team, away_score, home_score FROM rows
), weekly AS (
    SELECT season, team, week, count(*) AS p,
           sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts, sum(gf) AS gf, sum(ga) AS ga
    FROM res GROUP BY season, team, week
), spans AS (
    SELECT w.season, w.team, g.week
    FROM (SELECT season, team, min(week) AS first_week FROM weekly GROUP BY season, team) w
    JOIN (SELECT season, max(week) AS last_week FROM rows GROUP BY season) l ON w.season = l.season
    CROSS JOIN LATERAL (SELECT unnest(range(w.first_week, l.last_week + 1)) AS week) g
), tbl AS (
    SELECT s.season, s.week, s.team,
           CAST(sum(w.p) AS BIGINT) AS played, CAST(sum(w.pts) AS BIGINT) AS points,
           CAST(sum(w.gf) AS BIGINT) AS goals_for, CAST(sum(w.ga) AS BIGINT) AS goals_against
    FROM spans s JOIN weekly w ON w.season = s.season AND w.team = s.team AND w.week <= s.week
    GROUP BY s.season, s.week, s.team
)
SELECT season, week, team, played, points, goals_for, goals_against,
       goals_for - goals_against AS goal_difference,
       CAST(rank() OVER (PARTITION BY season, week
                         ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS position
FROM tbl

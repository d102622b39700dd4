-- Resolved incidents per (severity, region): exact mean, exact median and longest hours.
WITH r AS (
    SELECT severity, region, CAST(round(resolution_time_hours * 10) AS BIGINT) AS h
    FROM incident_reports WHERE resolved AND resolution_time_hours IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY severity, region ORDER BY h) AS pos,
           count(*) OVER (PARTITION BY severity, region) AS n
    FROM r
), t AS (
    SELECT severity, region, count(*) AS resolved_incidents, sum(h) AS s, max(h) AS mx,
           sum(CASE WHEN pos IN ((n + 1) // 2, n // 2 + 1) THEN h END) AS mid_sum,
           count(CASE WHEN pos IN ((n + 1) // 2, n // 2 + 1) THEN h END) AS mid_n
    FROM ranked GROUP BY severity, region
)
SELECT severity, region, resolved_incidents,
       CAST(sign(s) * ((200 * abs(s) + 10 * resolved_incidents) // (20 * resolved_incidents)) AS DOUBLE) / 100 AS avg_hours,
       CAST(sign(mid_sum) * ((200 * abs(mid_sum) + 10 * mid_n) // (20 * mid_n)) AS DOUBLE) / 100 AS median_hours,
       CAST(mx AS DOUBLE) / 10 AS max_hours
FROM t

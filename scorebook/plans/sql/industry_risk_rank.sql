-- Industries ranked within their region by exact mean impact (ties share a rank).
WITH t AS (
    SELECT region, industry, count(*) AS incidents,
           sum(CAST(round(impact_score * 10) AS BIGINT)) AS s
    FROM incident_reports
    WHERE region IS NOT NULL AND industry IS NOT NULL AND impact_score IS NOT NULL
    GROUP BY region, industry
)
SELECT a.region, a.industry, a.incidents,
       CAST(sign(a.s) * ((200 * abs(a.s) + 10 * a.incidents) // (20 * a.incidents)) AS DOUBLE) / 100 AS avg_impact_score,
       CAST(1 + (SELECT count(*) FROM t b WHERE b.region = a.region
                 AND b.s * a.incidents > a.s * b.incidents) AS INTEGER) AS risk_rank
FROM t a

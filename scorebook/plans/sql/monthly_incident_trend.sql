-- Monthly volume per incident type, with critical count and exact mean impact.
WITH t AS (
    SELECT CAST(date_trunc('month', incident_date) AS DATE) AS month, incident_type,
           count(*) AS incidents,
           count(CASE WHEN severity = 'Critical' THEN 1 END) AS critical_incidents,
           sum(CAST(round(impact_score * 10) AS BIGINT)) AS s, count(impact_score) AS n
    FROM incident_reports WHERE incident_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, incident_type, incidents, critical_incidents,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + 10 * n) // (20 * n)) AS DOUBLE) / 100 END AS avg_impact_score
FROM t

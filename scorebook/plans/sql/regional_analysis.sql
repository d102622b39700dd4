-- Per (region, industry): volume, exact mean impact, critical count, resolution rate.
WITH t AS (
    SELECT region, industry,
           count(*) AS total_incidents,
           sum(CAST(round(impact_score * 10) AS BIGINT)) AS impact_tenths,
           count(impact_score) AS impact_n,
           count(CASE WHEN severity = 'Critical' THEN 1 END) AS critical_incidents,
           count(CASE WHEN resolved THEN 1 END) AS resolved_count
    FROM incident_reports
    GROUP BY region, industry
)
SELECT region, industry, total_incidents,
       CASE WHEN impact_n > 0 THEN CAST(sign(impact_tenths) * ((200 * abs(impact_tenths) + 10 * impact_n) // (20 * impact_n)) AS DOUBLE) / 100 END AS avg_impact_score,
       critical_incidents, resolved_count,
       CAST((200 * 100 * resolved_count + total_incidents) // (2 * total_incidents) AS DOUBLE) / 100 AS resolution_rate_pct
FROM t
ORDER BY total_incidents DESC

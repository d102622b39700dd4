-- Per incident type; means are exact (tenths summed as integers) and rounded half away from zero.
WITH t AS (
    SELECT incident_type,
           count(*) AS total_incidents,
           count(CASE WHEN resolved THEN 1 END) AS resolved_incidents,
           count(CASE WHEN NOT resolved THEN 1 END) AS unresolved_incidents,
           sum(CAST(round(impact_score * 10) AS BIGINT)) AS impact_tenths,
           count(impact_score) AS impact_n,
           sum(CASE WHEN resolved THEN CAST(round(resolution_time_hours * 10) AS BIGINT) END) AS hours_tenths,
           count(CASE WHEN resolved THEN resolution_time_hours END) AS hours_n,
           min(incident_date) AS first_incident_date,
           max(incident_date) AS last_incident_date
    FROM incident_reports
    GROUP BY incident_type
)
SELECT incident_type, total_incidents, resolved_incidents, unresolved_incidents,
       CASE WHEN impact_n > 0 THEN CAST(sign(impact_tenths) * ((200 * abs(impact_tenths) + 10 * impact_n) // (20 * impact_n)) AS DOUBLE) / 100 END AS avg_impact_score,
       CASE WHEN hours_n > 0 THEN CAST(sign(hours_tenths) * ((200 * abs(hours_tenths) + 10 * hours_n) // (20 * hours_n)) AS DOUBLE) / 100 END AS avg_resolution_hours,
       first_incident_date, last_incident_date
FROM t
ORDER BY total_incidents DESC

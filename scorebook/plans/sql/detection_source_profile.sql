-- Per (detected_by, incident_type): volume, critical share, exact mean resolution hours.
WITH t AS (
    SELECT detected_by, incident_type, count(*) AS incidents,
           count(CASE WHEN severity = 'Critical' THEN 1 END) AS critical,
           sum(CASE WHEN resolved THEN CAST(round(resolution_time_hours * 10) AS BIGINT) END) AS s,
           count(CASE WHEN resolved THEN resolution_time_hours END) AS n
    FROM incident_reports GROUP BY detected_by, incident_type
)
SELECT detected_by, incident_type, incidents,
       CAST((200 * 100 * critical + incidents) // (2 * incidents) AS DOUBLE) / 100 AS critical_pct,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + 10 * n) // (20 * n)) AS DOUBLE) / 100 END AS avg_resolution_hours
FROM t

-- Every day counted by looking at all incidents: opened on it, closed on it, and open at its end.
WITH ids AS (
    SELECT incident_id, min(incident_date) AS opened, count(CASE WHEN resolved THEN 1 END) AS n_resolved,
           count(CASE WHEN NOT resolved THEN 1 END) AS n_open,
           min(CASE WHEN resolved AND isfinite(resolution_time_hours) AND resolution_time_hours >= 0
                    THEN resolution_time_hours END) AS hours
    FROM incident_reports GROUP BY incident_id
), spans AS (
    SELECT opened, CASE WHEN n_resolved > 0 THEN opened + CAST(floor(hours / 24) AS INTEGER) END AS closed
    FROM ids WHERE opened IS NOT NULL AND ((n_resolved > 0 AND hours IS NOT NULL) OR (n_resolved = 0 AND n_open > 0))
), days AS (
    SELECT CAST(unnest(generate_series(min(incident_date), max(incident_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM incident_reports
)
SELECT day, count(CASE WHEN opened = day THEN 1 END) AS opened, count(CASE WHEN closed = day THEN 1 END) AS closed,
       count(CASE WHEN opened <= day AND (closed IS NULL OR closed > day) THEN 1 END) AS open_incidents
FROM days LEFT JOIN spans ON opened <= day GROUP BY day

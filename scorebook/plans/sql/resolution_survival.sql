-- Product-limit estimate with each risk set counted from the incidents themselves.
WITH ids AS (
    SELECT incident_id, min(severity) AS severity, min(incident_date) AS opened,
           count(CASE WHEN resolved THEN 1 END) AS n_resolved, count(CASE WHEN NOT resolved THEN 1 END) AS n_open,
           min(CASE WHEN resolved AND isfinite(resolution_time_hours) AND resolution_time_hours >= 0
                    THEN resolution_time_hours END) AS hours
    FROM incident_reports GROUP BY incident_id
), timed AS (
    SELECT severity, n_resolved > 0 AS done,
           CASE WHEN n_resolved > 0 THEN hours
                WHEN n_open > 0 THEN 24.0 * date_diff('day', opened, (SELECT max(incident_date) FROM incident_reports))
           END AS hours
    FROM ids
), ends AS (
    SELECT severity, hours, count(*) AS resolved FROM timed WHERE done AND hours IS NOT NULL GROUP BY severity, hours
), risks AS (
    SELECT e.severity, e.hours, e.resolved, count(*) AS at_risk
    FROM ends e JOIN timed t ON t.severity IS NOT DISTINCT FROM e.severity AND t.hours >= e.hours
    GROUP BY e.severity, e.hours, e.resolved
)
SELECT severity, CAST(hours AS DOUBLE) AS hours, resolved, at_risk,
       product(1 - resolved / at_risk) OVER (PARTITION BY severity ORDER BY hours) AS share_open
FROM risks

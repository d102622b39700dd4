-- Ids with an unresolved report and no resolved one, aged at the table's latest date; among rows
-- carrying the earliest date, the least (severity, region) with NULL first is reported.
WITH ids AS (
    SELECT incident_id,
           count(CASE WHEN resolved THEN 1 END) AS n_resolved,
           count(CASE WHEN NOT resolved THEN 1 END) AS n_open,
           min(incident_date) AS first_date
    FROM incident_reports GROUP BY incident_id
), first_rows AS (
    SELECT i.incident_id,
           first(i.severity ORDER BY i.severity NULLS FIRST, i.region NULLS FIRST) AS severity,
           first(i.region ORDER BY i.severity NULLS FIRST, i.region NULLS FIRST) AS region
    FROM incident_reports i JOIN ids ON i.incident_id = ids.incident_id AND i.incident_date = ids.first_date
    GROUP BY i.incident_id
)
SELECT ids.incident_id, ids.first_date AS incident_date, f.severity, f.region,
       CAST(date_diff('day', ids.first_date, (SELECT max(incident_date) FROM incident_reports)) AS INTEGER) AS age_days
FROM ids LEFT JOIN first_rows f ON ids.incident_id = f.incident_id
WHERE ids.n_resolved = 0 AND ids.n_open > 0

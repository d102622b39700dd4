-- Critical incidents, newest first: severity exactly 'Critical'.
SELECT incident_id, incident_date, incident_type, severity, affected_systems, impact_score,
       resolved, resolution_time_hours, region, industry
FROM incident_reports
WHERE severity = 'Critical'
ORDER BY incident_date DESC NULLS FIRST, impact_score DESC NULLS FIRST

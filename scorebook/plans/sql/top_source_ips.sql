-- The 20 source addresses behind the most incidents.
WITH t AS (
    SELECT source_ip, count(*) AS incidents, count(DISTINCT incident_type) AS distinct_types,
           min(incident_date) AS first_seen, max(incident_date) AS last_seen
    FROM incident_reports WHERE source_ip IS NOT NULL GROUP BY source_ip
)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, source_ip ASC) AS INTEGER) AS rank,
       source_ip, incidents, distinct_types, first_seen, last_seen
FROM t
ORDER BY rank
LIMIT 20

-- Every ordered choice of two or three dated types at each address, kept where enough addresses show it.
WITH seen AS (
    SELECT DISTINCT source_ip, incident_date, incident_type FROM incident_reports
    WHERE incident_date IS NOT NULL AND incident_type IS NOT NULL
      AND regexp_full_match(source_ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
), total AS (
    SELECT count(*) AS n FROM (SELECT source_ip FROM seen GROUP BY source_ip HAVING count(DISTINCT incident_date) > 1)
), spans AS (
    SELECT source_ip, incident_type, min(incident_date) AS first_date, max(incident_date) AS last_date
    FROM seen GROUP BY ALL
), shown AS (
    SELECT a.source_ip, a.incident_type AS first_type, b.incident_type AS second_type, NULL AS third_type
    FROM spans a JOIN spans b ON a.source_ip = b.source_ip AND a.first_date < b.last_date
    UNION ALL
    SELECT DISTINCT a.source_ip, a.incident_type, b.incident_type, c.incident_type
    FROM spans a JOIN seen b ON a.source_ip = b.source_ip AND a.first_date < b.incident_date
                 JOIN spans c ON b.source_ip = c.source_ip AND b.incident_date < c.last_date
)
SELECT first_type, second_type, third_type, count(*) AS addresses, count(*) / any_value(n) AS share
FROM shown, total GROUP BY first_type, second_type, third_type HAVING 100 * count(*) >= any_value(n)

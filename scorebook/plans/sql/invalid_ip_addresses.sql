-- Address values that are not four dot-separated numbers 0-255 of 1 to 3 ASCII digits.
WITH v AS (
    SELECT 'source_ip' AS column_name, source_ip AS value, incident_id FROM incident_reports WHERE source_ip IS NOT NULL
    UNION ALL
    SELECT 'destination_ip', destination_ip, incident_id FROM incident_reports WHERE destination_ip IS NOT NULL
), checked AS (
    SELECT *, regexp_full_match(value, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_bool_and(list_transform(string_split(value, '.'), lambda p: TRY_CAST(p AS INTEGER) <= 255)) AS ok
    FROM v
)
SELECT column_name, value, count(*) AS occurrences, min(incident_id) AS example_incident_id
FROM checked WHERE NOT coalesce(ok, false)
GROUP BY column_name, value

-- Runs of an address's incidents separated by gaps of more than two days.
WITH r AS (
    SELECT source_ip, incident_date, incident_type, impact_score,
           lag(incident_date) OVER (PARTITION BY source_ip ORDER BY incident_date) AS prev
    FROM incident_reports WHERE source_ip IS NOT NULL AND incident_date IS NOT NULL
), c AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('day', prev, incident_date) > 2 THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_ip ORDER BY incident_date ROWS UNBOUNDED PRECEDING) AS campaign
    FROM r
)
SELECT source_ip, min(incident_date) AS campaign_start, max(incident_date) AS campaign_end,
       count(*) AS incidents, count(DISTINCT incident_type) AS distinct_types, max(impact_score) AS max_impact
FROM c GROUP BY source_ip, campaign

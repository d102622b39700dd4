-- Weeks (starting Monday) in which a type's count is at least 3 sample deviations above its mean.
WITH w AS (
    SELECT incident_type, CAST(date_trunc('week', incident_date) AS DATE) AS week_start, count(*) AS incidents
    FROM incident_reports WHERE incident_date IS NOT NULL AND incident_type IS NOT NULL
    GROUP BY 1, 2
), s AS (
    SELECT *, count(*) OVER (PARTITION BY incident_type) AS weeks,
           avg(incidents) OVER (PARTITION BY incident_type) AS mean,
           stddev_samp(incidents) OVER (PARTITION BY incident_type) AS sd
    FROM w
)
SELECT incident_type, week_start, incidents, round((incidents - mean) / sd, 2) AS z_score
FROM s WHERE weeks >= 2 AND sd > 0 AND (incidents - mean) / sd >= 3

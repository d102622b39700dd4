-- Per incident type, the week from which its weekly volume differs most, and whether that is more than chance.
WITH dated AS (
    SELECT incident_type, incident_date, CAST(date_trunc('week', incident_date) AS DATE) AS week_start
    FROM incident_reports WHERE incident_type IS NOT NULL AND incident_date IS NOT NULL
), complete AS (
    SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS week_start
    FROM (SELECT unnest(generate_series(min(incident_date), max(incident_date), INTERVAL 1 DAY)) AS d FROM dated)
    GROUP BY 1 HAVING count(*) = 7
), w AS (
    SELECT t.incident_type, c.week_start, count(d.incident_date) AS n
    FROM (SELECT DISTINCT incident_type FROM dated) t CROSS JOIN complete c
    LEFT JOIN dated d ON d.incident_type = t.incident_type AND d.week_start = c.week_start
    GROUP BY 1, 2
), noise AS (
    SELECT incident_type, sqrt(avg(step * step) / 2) AS sd
    FROM (SELECT incident_type, n - lag(n) OVER (PARTITION BY incident_type ORDER BY week_start) AS step FROM w)
    GROUP BY 1
), splits AS (
    SELECT b.incident_type, b.week_start, sum(a.n) FILTER (a.week_start < b.week_start) AS before,
           count(*) FILTER (a.week_start < b.week_start) AS weeks_before, sum(a.n) AS total, count(*) AS weeks
    FROM w b JOIN w a ON a.incident_type = b.incident_type
    GROUP BY 1, 2
)
SELECT incident_type, week_start AS shift_week, before / weeks_before AS weekly_before,
       (total - before) / (weeks - weeks_before) AS weekly_after,
       abs(before - weeks_before * total / weeks) >= 1.63 * sd * sqrt(weeks) AS lasting
FROM splits JOIN noise USING (incident_type)
WHERE weeks_before > 0 AND sd > 0
QUALIFY row_number() OVER (PARTITION BY incident_type ORDER BY abs(weeks * before - weeks_before * total) DESC, week_start) = 1

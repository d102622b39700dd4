-- One step per prefix length; each leaves out the incidents of hotspots found before it.
WITH rows32 AS (
    SELECT list_transform(string_split(source_ip, '.'), lambda p: CAST(p AS INTEGER)) AS p FROM incident_reports
    WHERE regexp_full_match(source_ip, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
), addresses AS (
    SELECT p[1] AS a, p[2] AS b, p[3] AS c, p[4] AS d, count(*) AS n,
           100 * count(*) >= (SELECT count(*) FROM rows32) AS hot FROM rows32 GROUP BY ALL
), nets24 AS (
    SELECT a, b, c, sum(n) AS n, sum(CASE WHEN hot THEN 0 ELSE n END) AS own24,
           100 * own24 >= (SELECT count(*) FROM rows32) AS hot FROM addresses GROUP BY a, b, c
), nets16 AS (
    SELECT a, b, sum(n) AS n, sum(CASE WHEN hot THEN 0 ELSE own24 END) AS own16,
           100 * own16 >= (SELECT count(*) FROM rows32) AS hot FROM nets24 GROUP BY a, b
), nets8 AS (
    SELECT a, sum(n) AS n, sum(CASE WHEN hot THEN 0 ELSE own16 END) AS own8,
           100 * own8 >= (SELECT count(*) FROM rows32) AS hot FROM nets16 GROUP BY a
)
SELECT concat_ws('.', a, b, c, d) || '/32' AS address_range, 32 AS prefix_length, CAST(n AS BIGINT) AS incidents,
       CAST(n AS BIGINT) AS own_incidents FROM addresses WHERE hot
UNION ALL SELECT concat_ws('.', a, b, c, 0) || '/24', 24, CAST(n AS BIGINT), CAST(own24 AS BIGINT) FROM nets24 WHERE hot
UNION ALL SELECT concat_ws('.', a, b, 0, 0) || '/16', 16, CAST(n AS BIGINT), CAST(own16 AS BIGINT) FROM nets16 WHERE hot
UNION ALL SELECT concat_ws('.', a, 0, 0, 0) || '/8', 8, CAST(n AS BIGINT), CAST(own8 AS BIGINT) FROM nets8 WHERE hot

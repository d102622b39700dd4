-- Files whose header line arrived more than once.
SELECT file_path, any_value(source) AS source, count(*) AS copies,
       count(DISTINCT received_at) AS distinct_arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM csv_drops WHERE line_no = 1
GROUP BY file_path HAVING count(*) > 1

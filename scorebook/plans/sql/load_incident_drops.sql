-- Typed rows of every valid delivered incidents line: the delivery's header must equal the
-- declared one, the line must split into 14 fields, each field parse as its type (untrimmed)
-- and each string fit its width; 'NULL' or an empty field is missing.
WITH inc_lines AS (
    SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM csv_drops WHERE source = 'incidents'
), inc_headers AS (
    SELECT DISTINCT file_path, received_at,
           CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS header
    FROM inc_lines WHERE line_no = 1
), inc_split AS (
    SELECT l.source, l.file_path, l.received_at, l.line_no, l.line, h.header, string_split(l.text, ',') AS f
    FROM inc_lines l LEFT JOIN inc_headers h USING (file_path, received_at)
    WHERE l.line_no > 1 AND l.text <> ''
), inc_parsed AS (
    SELECT source, file_path, received_at, line_no, line,
           CASE WHEN header IS NULL OR header <> 'incident_id,incident_date,incident_type,severity,affected_systems,source_ip,destination_ip,attack_vector,impact_score,resolved,resolution_time_hours,detected_by,region,industry' THEN 'header'
                WHEN len(f) <> 14 THEN 'field_count'
                WHEN (NOT (f[2] IS NULL OR f[2] = 'NULL' OR f[2] = '') AND CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END IS NULL) OR (NOT (f[9] IS NULL OR f[9] = 'NULL' OR f[9] = '') AND CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END IS NULL) OR (NOT (f[10] IS NULL OR f[10] = 'NULL' OR f[10] = '') AND CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END IS NULL) OR (NOT (f[11] IS NULL OR f[11] = 'NULL' OR f[11] = '') AND CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END IS NULL) THEN 'type'
                WHEN (NOT (f[1] IS NULL OR f[1] = 'NULL' OR f[1] = '') AND length(f[1]) > 50) OR (NOT (f[3] IS NULL OR f[3] = 'NULL' OR f[3] = '') AND length(f[3]) > 100) OR (NOT (f[4] IS NULL OR f[4] = 'NULL' OR f[4] = '') AND length(f[4]) > 20) OR (NOT (f[5] IS NULL OR f[5] = 'NULL' OR f[5] = '') AND length(f[5]) > 200) OR (NOT (f[6] IS NULL OR f[6] = 'NULL' OR f[6] = '') AND length(f[6]) > 50) OR (NOT (f[7] IS NULL OR f[7] = 'NULL' OR f[7] = '') AND length(f[7]) > 50) OR (NOT (f[8] IS NULL OR f[8] = 'NULL' OR f[8] = '') AND length(f[8]) > 100) OR (NOT (f[12] IS NULL OR f[12] = 'NULL' OR f[12] = '') AND length(f[12]) > 100) OR (NOT (f[13] IS NULL OR f[13] = 'NULL' OR f[13] = '') AND length(f[13]) > 50) OR (NOT (f[14] IS NULL OR f[14] = 'NULL' OR f[14] = '') AND length(f[14]) > 50) THEN 'width' END AS reason,
           CASE WHEN NOT (f[1] IS NULL OR f[1] = 'NULL' OR f[1] = '') THEN f[1] END AS incident_id,
           CASE WHEN NOT (f[2] IS NULL OR f[2] = 'NULL' OR f[2] = '') THEN CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END END AS incident_date,
           CASE WHEN NOT (f[3] IS NULL OR f[3] = 'NULL' OR f[3] = '') THEN f[3] END AS incident_type,
           CASE WHEN NOT (f[4] IS NULL OR f[4] = 'NULL' OR f[4] = '') THEN f[4] END AS severity,
           CASE WHEN NOT (f[5] IS NULL OR f[5] = 'NULL' OR f[5] = '') THEN f[5] END AS affected_systems,
           CASE WHEN NOT (f[6] IS NULL OR f[6] = 'NULL' OR f[6] = '') THEN f[6] END AS source_ip,
           CASE WHEN NOT (f[7] IS NULL OR f[7] = 'NULL' OR f[7] = '') THEN f[7] END AS destination_ip,
           CASE WHEN NOT (f[8] IS NULL OR f[8] = 'NULL' OR f[8] = '') THEN f[8] END AS attack_vector,
           CASE WHEN NOT (f[9] IS NULL OR f[9] = 'NULL' OR f[9] = '') THEN CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END END AS impact_score,
           CASE WHEN NOT (f[10] IS NULL OR f[10] = 'NULL' OR f[10] = '') THEN CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END END AS resolved,
           CASE WHEN NOT (f[11] IS NULL OR f[11] = 'NULL' OR f[11] = '') THEN CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END END AS resolution_time_hours,
           CASE WHEN NOT (f[12] IS NULL OR f[12] = 'NULL' OR f[12] = '') THEN f[12] END AS detected_by,
           CASE WHEN NOT (f[13] IS NULL OR f[13] = 'NULL' OR f[13] = '') THEN f[13] END AS region,
           CASE WHEN NOT (f[14] IS NULL OR f[14] = 'NULL' OR f[14] = '') THEN f[14] END AS industry
    FROM inc_split
)
SELECT incident_id, incident_date, incident_type, severity, affected_systems, source_ip, destination_ip, attack_vector, impact_score, resolved, resolution_time_hours, detected_by, region, industry, file_path, line_no, received_at
FROM inc_parsed WHERE reason IS NULL
ORDER BY file_path, received_at, line_no

-- Typed rows of every valid delivered matches line: the delivery's header must equal the
-- declared one, the line must split into 11 fields, each field parse as its type (untrimmed)
-- and each string fit its width; 'NULL' or an empty field is missing.
WITH mat_lines AS (
    SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM csv_drops WHERE source = 'matches'
), mat_headers AS (
    SELECT DISTINCT file_path, received_at,
           CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS header
    FROM mat_lines WHERE line_no = 1
), mat_split AS (
    SELECT l.source, l.file_path, l.received_at, l.line_no, l.line, h.header, string_split(l.text, ',') AS f
    FROM mat_lines l LEFT JOIN mat_headers h USING (file_path, received_at)
    WHERE l.line_no > 1 AND l.text <> ''
), mat_parsed AS (
    SELECT source, file_path, received_at, line_no, line,
           CASE WHEN header IS NULL OR header <> 'match_id,match_date,season,week,home_team,away_team,home_score,away_score,stadium,attendance,referee' THEN 'header'
                WHEN len(f) <> 11 THEN 'field_count'
                WHEN (NOT (f[2] IS NULL OR f[2] = 'NULL' OR f[2] = '') AND CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END IS NULL) OR (NOT (f[4] IS NULL OR f[4] = 'NULL' OR f[4] = '') AND CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END IS NULL) OR (NOT (f[7] IS NULL OR f[7] = 'NULL' OR f[7] = '') AND CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END IS NULL) OR (NOT (f[8] IS NULL OR f[8] = 'NULL' OR f[8] = '') AND CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END IS NULL) OR (NOT (f[10] IS NULL OR f[10] = 'NULL' OR f[10] = '') AND CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END IS NULL) THEN 'type'
                WHEN (NOT (f[1] IS NULL OR f[1] = 'NULL' OR f[1] = '') AND length(f[1]) > 50) OR (NOT (f[3] IS NULL OR f[3] = 'NULL' OR f[3] = '') AND length(f[3]) > 20) OR (NOT (f[5] IS NULL OR f[5] = 'NULL' OR f[5] = '') AND length(f[5]) > 100) OR (NOT (f[6] IS NULL OR f[6] = 'NULL' OR f[6] = '') AND length(f[6]) > 100) OR (NOT (f[9] IS NULL OR f[9] = 'NULL' OR f[9] = '') AND length(f[9]) > 200) OR (NOT (f[11] IS NULL OR f[11] = 'NULL' OR f[11] = '') AND length(f[11]) > 100) THEN 'width' END AS reason,
           CASE WHEN NOT (f[1] IS NULL OR f[1] = 'NULL' OR f[1] = '') THEN f[1] END AS match_id,
           CASE WHEN NOT (f[2] IS NULL OR f[2] = 'NULL' OR f[2] = '') THEN CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END END AS match_date,
           CASE WHEN NOT (f[3] IS NULL OR f[3] = 'NULL' OR f[3] = '') THEN f[3] END AS season,
           CASE WHEN NOT (f[4] IS NULL OR f[4] = 'NULL' OR f[4] = '') THEN CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END END AS week,
           CASE WHEN NOT (f[5] IS NULL OR f[5] = 'NULL' OR f[5] = '') THEN f[5] END AS home_team,
           CASE WHEN NOT (f[6] IS NULL OR f[6] = 'NULL' OR f[6] = '') THEN f[6] END AS away_team,
           CASE WHEN NOT (f[7] IS NULL OR f[7] = 'NULL' OR f[7] = '') THEN CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END END AS home_score,
           CASE WHEN NOT (f[8] IS NULL OR f[8] = 'NULL' OR f[8] = '') THEN CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END END AS away_score,
           CASE WHEN NOT (f[9] IS NULL OR f[9] = 'NULL' OR f[9] = '') THEN f[9] END AS stadium,
           CASE WHEN NOT (f[10] IS NULL OR f[10] = 'NULL' OR f[10] = '') THEN CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END END AS attendance,
           CASE WHEN NOT (f[11] IS NULL OR f[11] = 'NULL' OR f[11] = '') THEN f[11] END AS referee
    FROM mat_split
)
SELECT match_id, match_date, season, week, home_team, away_team, home_score, away_score, stadium, attendance, referee, file_path, line_no, received_at
FROM mat_parsed WHERE reason IS NULL
ORDER BY file_path, received_at, line_no

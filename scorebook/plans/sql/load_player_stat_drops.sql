-- Typed rows of every valid delivered player_stats line: the delivery's header must equal the
-- declared one, the line must split into 15 fields, each field parse as its type (untrimmed)
-- and each string fit its width; 'NULL' or an empty field is missing.
WITH ps_lines AS (
    SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM csv_drops WHERE source = 'player_stats'
), ps_headers AS (
    SELECT DISTINCT file_path, received_at,
           CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS header
    FROM ps_lines WHERE line_no = 1
), ps_split AS (
    SELECT l.source, l.file_path, l.received_at, l.line_no, l.line, h.header, string_split(l.text, ',') AS f
    FROM ps_lines l LEFT JOIN ps_headers h USING (file_path, received_at)
    WHERE l.line_no > 1 AND l.text <> ''
), ps_parsed AS (
    SELECT source, file_path, received_at, line_no, line,
           CASE WHEN header IS NULL OR header <> 'player_stat_id,match_id,player_name,team,position,minutes_played,goals,assists,shots,shots_on_target,passes_completed,pass_accuracy,tackles,yellow_cards,red_cards' THEN 'header'
                WHEN len(f) <> 15 THEN 'field_count'
                WHEN (NOT (f[6] IS NULL OR f[6] = 'NULL' OR f[6] = '') AND CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END IS NULL) OR (NOT (f[7] IS NULL OR f[7] = 'NULL' OR f[7] = '') AND CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END IS NULL) OR (NOT (f[8] IS NULL OR f[8] = 'NULL' OR f[8] = '') AND CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END IS NULL) OR (NOT (f[9] IS NULL OR f[9] = 'NULL' OR f[9] = '') AND CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END IS NULL) OR (NOT (f[10] IS NULL OR f[10] = 'NULL' OR f[10] = '') AND CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END IS NULL) OR (NOT (f[11] IS NULL OR f[11] = 'NULL' OR f[11] = '') AND CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END IS NULL) OR (NOT (f[12] IS NULL OR f[12] = 'NULL' OR f[12] = '') AND CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END IS NULL) OR (NOT (f[13] IS NULL OR f[13] = 'NULL' OR f[13] = '') AND CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END IS NULL) OR (NOT (f[14] IS NULL OR f[14] = 'NULL' OR f[14] = '') AND CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END IS NULL) OR (NOT (f[15] IS NULL OR f[15] = 'NULL' OR f[15] = '') AND CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END IS NULL) THEN 'type'
                WHEN (NOT (f[1] IS NULL OR f[1] = 'NULL' OR f[1] = '') AND length(f[1]) > 50) OR (NOT (f[2] IS NULL OR f[2] = 'NULL' OR f[2] = '') AND length(f[2]) > 50) OR (NOT (f[3] IS NULL OR f[3] = 'NULL' OR f[3] = '') AND length(f[3]) > 100) OR (NOT (f[4] IS NULL OR f[4] = 'NULL' OR f[4] = '') AND length(f[4]) > 100) OR (NOT (f[5] IS NULL OR f[5] = 'NULL' OR f[5] = '') AND length(f[5]) > 50) THEN 'width' END AS reason,
           CASE WHEN NOT (f[1] IS NULL OR f[1] = 'NULL' OR f[1] = '') THEN f[1] END AS player_stat_id,
           CASE WHEN NOT (f[2] IS NULL OR f[2] = 'NULL' OR f[2] = '') THEN f[2] END AS match_id,
           CASE WHEN NOT (f[3] IS NULL OR f[3] = 'NULL' OR f[3] = '') THEN f[3] END AS player_name,
           CASE WHEN NOT (f[4] IS NULL OR f[4] = 'NULL' OR f[4] = '') THEN f[4] END AS team,
           CASE WHEN NOT (f[5] IS NULL OR f[5] = 'NULL' OR f[5] = '') THEN f[5] END AS position,
           CASE WHEN NOT (f[6] IS NULL OR f[6] = 'NULL' OR f[6] = '') THEN CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END END AS minutes_played,
           CASE WHEN NOT (f[7] IS NULL OR f[7] = 'NULL' OR f[7] = '') THEN CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END END AS goals,
           CASE WHEN NOT (f[8] IS NULL OR f[8] = 'NULL' OR f[8] = '') THEN CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END END AS assists,
           CASE WHEN NOT (f[9] IS NULL OR f[9] = 'NULL' OR f[9] = '') THEN CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END END AS shots,
           CASE WHEN NOT (f[10] IS NULL OR f[10] = 'NULL' OR f[10] = '') THEN CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END END AS shots_on_target,
           CASE WHEN NOT (f[11] IS NULL OR f[11] = 'NULL' OR f[11] = '') THEN CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END END AS passes_completed,
           CASE WHEN NOT (f[12] IS NULL OR f[12] = 'NULL' OR f[12] = '') THEN CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END END AS pass_accuracy,
           CASE WHEN NOT (f[13] IS NULL OR f[13] = 'NULL' OR f[13] = '') THEN CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END END AS tackles,
           CASE WHEN NOT (f[14] IS NULL OR f[14] = 'NULL' OR f[14] = '') THEN CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END END AS yellow_cards,
           CASE WHEN NOT (f[15] IS NULL OR f[15] = 'NULL' OR f[15] = '') THEN CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END END AS red_cards
    FROM ps_split
)
SELECT player_stat_id, match_id, player_name, team, position, minutes_played, goals, assists, shots, shots_on_target, passes_completed, pass_accuracy, tackles, yellow_cards, red_cards, file_path, line_no, received_at
FROM ps_parsed WHERE reason IS NULL
ORDER BY file_path, received_at, line_no

-- Raw strings longer than their declared width, per table, column and record id.
WITH v AS (
    SELECT 'incident_reports' AS table_name, 'incident_id' AS column_name, incident_id AS record_id, length(incident_id) AS len FROM incident_reports WHERE length(incident_id) > 50
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'incident_type' AS column_name, incident_id AS record_id, length(incident_type) AS len FROM incident_reports WHERE length(incident_type) > 100
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'severity' AS column_name, incident_id AS record_id, length(severity) AS len FROM incident_reports WHERE length(severity) > 20
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'affected_systems' AS column_name, incident_id AS record_id, length(affected_systems) AS len FROM incident_reports WHERE length(affected_systems) > 200
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'source_ip' AS column_name, incident_id AS record_id, length(source_ip) AS len FROM incident_reports WHERE length(source_ip) > 50
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'destination_ip' AS column_name, incident_id AS record_id, length(destination_ip) AS len FROM incident_reports WHERE length(destination_ip) > 50
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'attack_vector' AS column_name, incident_id AS record_id, length(attack_vector) AS len FROM incident_reports WHERE length(attack_vector) > 100
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'detected_by' AS column_name, incident_id AS record_id, length(detected_by) AS len FROM incident_reports WHERE length(detected_by) > 100
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'region' AS column_name, incident_id AS record_id, length(region) AS len FROM incident_reports WHERE length(region) > 50
    UNION ALL
    SELECT 'incident_reports' AS table_name, 'industry' AS column_name, incident_id AS record_id, length(industry) AS len FROM incident_reports WHERE length(industry) > 50
    UNION ALL
    SELECT 'match_results' AS table_name, 'match_id' AS column_name, match_id AS record_id, length(match_id) AS len FROM match_results WHERE length(match_id) > 50
    UNION ALL
    SELECT 'match_results' AS table_name, 'season' AS column_name, match_id AS record_id, length(season) AS len FROM match_results WHERE length(season) > 20
    UNION ALL
    SELECT 'match_results' AS table_name, 'home_team' AS column_name, match_id AS record_id, length(home_team) AS len FROM match_results WHERE length(home_team) > 100
    UNION ALL
    SELECT 'match_results' AS table_name, 'away_team' AS column_name, match_id AS record_id, length(away_team) AS len FROM match_results WHERE length(away_team) > 100
    UNION ALL
    SELECT 'match_results' AS table_name, 'stadium' AS column_name, match_id AS record_id, length(stadium) AS len FROM match_results WHERE length(stadium) > 200
    UNION ALL
    SELECT 'match_results' AS table_name, 'referee' AS column_name, match_id AS record_id, length(referee) AS len FROM match_results WHERE length(referee) > 100
    UNION ALL
    SELECT 'player_match_stats' AS table_name, 'player_stat_id' AS column_name, player_stat_id AS record_id, length(player_stat_id) AS len FROM player_match_stats WHERE length(player_stat_id) > 50
    UNION ALL
    SELECT 'player_match_stats' AS table_name, 'match_id' AS column_name, player_stat_id AS record_id, length(match_id) AS len FROM player_match_stats WHERE length(match_id) > 50
    UNION ALL
    SELECT 'player_match_stats' AS table_name, 'player_name' AS column_name, player_stat_id AS record_id, length(player_name) AS len FROM player_match_stats WHERE length(player_name) > 100
    UNION ALL
    SELECT 'player_match_stats' AS table_name, 'team' AS column_name, player_stat_id AS record_id, length(team) AS len FROM player_match_stats WHERE length(team) > 100
    UNION ALL
    SELECT 'player_match_stats' AS table_name, 'position' AS column_name, player_stat_id AS record_id, length(position) AS len FROM player_match_stats WHERE length(position) > 50
)
SELECT table_name, column_name, record_id, CAST(max(len) AS INTEGER) AS max_length, count(*) AS occurrences
FROM v GROUP BY table_name, column_name, record_id

-- Declared accepted-value rules on the staging relations: values outside their lists.
WITH stage_incidents AS (
        SELECT * FROM incident_reports
),
stage_matches AS (
        SELECT *, home_score + away_score AS total_goals,
               CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team ELSE 'Draw' END AS winner,
               CASE WHEN home_score > away_score THEN 'Home Win' WHEN away_score > home_score THEN 'Away Win' ELSE 'Draw' END AS result_type
        FROM match_results
),
stage_player_stats AS (
        SELECT *, CASE WHEN shots > 0 THEN CAST(sign(shots_on_target) * ((20000 * abs(shots_on_target) + shots) // (2 * shots)) AS DOUBLE) / 100 ELSE 0.0 END AS shot_accuracy,
               goals + assists AS goal_involvement
        FROM player_match_stats
),
cells AS (
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'incident_id' AS column_name, CAST(incident_id AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'incident_date' AS column_name, CAST(incident_date AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'incident_type' AS column_name, CAST(incident_type AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'severity' AS column_name, CAST(severity AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'affected_systems' AS column_name, CAST(affected_systems AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'source_ip' AS column_name, CAST(source_ip AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'destination_ip' AS column_name, CAST(destination_ip AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'attack_vector' AS column_name, CAST(attack_vector AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'impact_score' AS column_name, CAST(impact_score AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'resolved' AS column_name, CAST(resolved AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'resolution_time_hours' AS column_name, CAST(resolution_time_hours AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'detected_by' AS column_name, CAST(detected_by AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'region' AS column_name, CAST(region AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_incidents' AS relation, CAST(incident_id AS VARCHAR) AS record_id, 'industry' AS column_name, CAST(industry AS VARCHAR) AS value FROM stage_incidents
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'match_id' AS column_name, CAST(match_id AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'match_date' AS column_name, CAST(match_date AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'season' AS column_name, CAST(season AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'week' AS column_name, CAST(week AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'home_team' AS column_name, CAST(home_team AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'away_team' AS column_name, CAST(away_team AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'home_score' AS column_name, CAST(home_score AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'away_score' AS column_name, CAST(away_score AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'stadium' AS column_name, CAST(stadium AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'attendance' AS column_name, CAST(attendance AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'referee' AS column_name, CAST(referee AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'total_goals' AS column_name, CAST(total_goals AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'winner' AS column_name, CAST(winner AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_matches' AS relation, CAST(match_id AS VARCHAR) AS record_id, 'result_type' AS column_name, CAST(result_type AS VARCHAR) AS value FROM stage_matches
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'player_stat_id' AS column_name, CAST(player_stat_id AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'match_id' AS column_name, CAST(match_id AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'player_name' AS column_name, CAST(player_name AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'team' AS column_name, CAST(team AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'position' AS column_name, CAST(position AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'minutes_played' AS column_name, CAST(minutes_played AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'goals' AS column_name, CAST(goals AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'assists' AS column_name, CAST(assists AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'shots' AS column_name, CAST(shots AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'shots_on_target' AS column_name, CAST(shots_on_target AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'passes_completed' AS column_name, CAST(passes_completed AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'pass_accuracy' AS column_name, CAST(pass_accuracy AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'tackles' AS column_name, CAST(tackles AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'yellow_cards' AS column_name, CAST(yellow_cards AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'red_cards' AS column_name, CAST(red_cards AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'shot_accuracy' AS column_name, CAST(shot_accuracy AS VARCHAR) AS value FROM stage_player_stats
    UNION ALL
    SELECT 'stage_player_stats' AS relation, CAST(player_stat_id AS VARCHAR) AS record_id, 'goal_involvement' AS column_name, CAST(goal_involvement AS VARCHAR) AS value FROM stage_player_stats
),
rules AS (
    SELECT * FROM check_rules WHERE relation IN ('stage_incidents', 'stage_matches', 'stage_player_stats')
)
SELECT r.rule_id, r.relation, r.column_name, c.value, count(*) AS occurrences
FROM rules r JOIN cells c ON c.relation = r.relation AND c.column_name = r.column_name
WHERE r.check_name = 'accepted_values' AND c.value IS NOT NULL AND NOT list_contains(r.accepted_values, c.value)
GROUP BY r.rule_id, r.relation, r.column_name, c.value

-- Deliveries whose cleaned header is not the declared column list, with missing and extra names.
WITH h AS (
    SELECT DISTINCT file_path, received_at, source,
           CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS header
    FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
          FROM csv_drops WHERE line_no = 1)
), d AS (
    SELECT *, CASE source
        WHEN 'incidents' THEN string_split('incident_id,incident_date,incident_type,severity,affected_systems,source_ip,destination_ip,attack_vector,impact_score,resolved,resolution_time_hours,detected_by,region,industry', ',')
        WHEN 'matches' THEN string_split('match_id,match_date,season,week,home_team,away_team,home_score,away_score,stadium,attendance,referee', ',')
        WHEN 'player_stats' THEN string_split('player_stat_id,match_id,player_name,team,position,minutes_played,goals,assists,shots,shots_on_target,passes_completed,pass_accuracy,tackles,yellow_cards,red_cards', ',')
        END AS declared, string_split(header, ',') AS names
    FROM h
)
SELECT file_path, received_at, source, header,
       list_filter(declared, lambda n: NOT list_contains(names, n)) AS missing_columns,
       list_filter(names, lambda n: NOT list_contains(coalesce(declared, []), n)) AS extra_columns
FROM d WHERE header IS DISTINCT FROM array_to_string(declared, ',')

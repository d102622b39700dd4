-- Players recorded more than once in one match (NULL keys equal), and whether copies agree.
SELECT match_id, player_name, team, position, count(*) AS lines,
       count(DISTINCT player_stat_id) AS distinct_ids,
       count(DISTINCT (minutes_played, goals, assists, shots, shots_on_target, passes_completed,
                       pass_accuracy, tackles, yellow_cards, red_cards)) = 1 AS identical
FROM player_match_stats
GROUP BY match_id, player_name, team, position
HAVING count(*) > 1

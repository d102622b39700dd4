-- Plausibility rules broken per player line id (NULL breaks nothing).
WITH r AS (
    SELECT player_stat_id, 'on_target_above_shots' AS rule FROM player_match_stats WHERE shots_on_target > shots
    UNION ALL
    SELECT player_stat_id, 'pass_accuracy_range' FROM player_match_stats WHERE pass_accuracy < 0 OR pass_accuracy > 100
    UNION ALL
    SELECT player_stat_id, 'minutes_range' FROM player_match_stats WHERE minutes_played < 0 OR minutes_played > 130
    UNION ALL
    SELECT player_stat_id, 'negative_count' FROM player_match_stats
    WHERE goals < 0 OR assists < 0 OR shots < 0 OR shots_on_target < 0 OR passes_completed < 0
       OR tackles < 0 OR yellow_cards < 0 OR red_cards < 0
)
SELECT player_stat_id, rule, count(*) AS occurrences FROM r GROUP BY player_stat_id, rule

-- Weekly scorers. Row shot accuracy is kept in hundredths as an integer, rounded half away
-- from zero; means are exact integer ratios rounded the same way.
WITH j AS (
    SELECT s.*, m.week,
           CASE WHEN s.shots > 0 THEN sign(s.shots_on_target) * ((20000 * abs(s.shots_on_target) + s.shots) // (2 * s.shots))
                ELSE 0 END AS acc_h
    FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
), g AS (
    SELECT week, player_name, team, position,
           count(DISTINCT match_id) AS matches_played,
           CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
           CAST(sum(goals) AS BIGINT) AS goals,
           CAST(sum(assists) AS BIGINT) AS assists,
           CAST(sum(goals + assists) AS BIGINT) AS goal_involvements,
           CAST(sum(shots) AS BIGINT) AS shots,
           CAST(sum(shots_on_target) AS BIGINT) AS shots_on_target,
           sum(acc_h) AS acc_sum, count(acc_h) AS acc_n,
           sum(CAST(round(pass_accuracy * 10) AS BIGINT)) AS pa_tenths, count(pass_accuracy) AS pa_n
    FROM j
    GROUP BY week, player_name, team, position
    HAVING sum(goals) > 0
)
SELECT week, player_name, team, position, matches_played, total_minutes, goals, assists, goal_involvements,
       CAST(sign(goals) * ((200 * abs(goals) + matches_played) // (2 * matches_played)) AS DOUBLE) / 100 AS goals_per_game,
       CAST(sign(goal_involvements) * ((200 * abs(goal_involvements) + matches_played) // (2 * matches_played)) AS DOUBLE) / 100 AS involvements_per_game,
       shots, shots_on_target,
       CASE WHEN acc_n > 0 THEN CAST(sign(acc_sum) * ((2 * abs(acc_sum) + acc_n) // (2 * acc_n)) AS DOUBLE) / 100 END AS avg_shot_accuracy,
       CASE WHEN pa_n > 0 THEN CAST(sign(pa_tenths) * ((200 * abs(pa_tenths) + 10 * pa_n) // (20 * pa_n)) AS DOUBLE) / 100 END AS avg_pass_accuracy
FROM g
ORDER BY week DESC NULLS FIRST, goals DESC NULLS FIRST, assists DESC NULLS FIRST

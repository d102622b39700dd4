-- Moves between form bands from one listed week of a player to the next.
WITH form AS (
WITH j AS (
    SELECT s.*, m.week FROM player_match_stats s JOIN match_results m ON s.match_id = m.match_id
), g AS (
    SELECT week, player_name, team, position,
           count(DISTINCT match_id) AS appearances,
           CAST(sum(minutes_played) AS BIGINT) AS minutes,
           CAST(sum(goals) AS BIGINT) AS goals,
           CAST(sum(assists) AS BIGINT) AS assists,
           CAST(sum(shots) AS BIGINT) AS shots,
           CAST(sum(shots_on_target) AS BIGINT) AS shots_on_target,
           CAST(sum(passes_completed) AS BIGINT) AS passes,
           CAST(sum(tackles) AS BIGINT) AS tackles,
           CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards,
           CAST(sum(red_cards) AS BIGINT) AS red_cards,
           CAST(sum(CAST(round(pass_accuracy * 10) AS BIGINT)) AS BIGINT) AS pa_tenths,
           count(pass_accuracy) AS pa_n
    FROM j
    GROUP BY week, player_name, team, position
), s AS (
    SELECT *,
           CASE WHEN pa_n > 0 THEN 20 * pa_n * (10 * goals + 7 * assists + 2 * shots_on_target - 5 * yellow_cards - 20 * red_cards)
                                   + 30 * pa_n * tackles + pa_tenths END AS score_x,
           CASE WHEN 50 + 15 * goals + 10 * assists + 2 * shots_on_target - 5 * yellow_cards IS NOT NULL
                THEN least(greatest(50 + 15 * goals + 10 * assists + 2 * shots_on_target - 5 * yellow_cards, 0), 100)
           END AS rating_tenths
    FROM g
)
SELECT week, player_name, team, position, appearances, minutes, goals, assists,
       CAST(sign(goals + assists) * ((200 * abs(goals + assists) + appearances) // (2 * appearances)) AS DOUBLE) / 100 AS contribution_per_game,
       shots, shots_on_target,
       CASE WHEN shots <> 0 THEN CAST(sign(shots_on_target) * sign(shots) * ((2000 * abs(shots_on_target) + abs(shots)) // (2 * abs(shots))) AS DOUBLE) / 10 END AS shot_accuracy_pct,
       CAST(sign(passes) * ((20 * abs(passes) + appearances) // (2 * appearances)) AS DOUBLE) / 10 AS passes_per_game,
       CASE WHEN pa_n > 0 THEN CAST(sign(pa_tenths) * ((2 * abs(pa_tenths) + pa_n) // (2 * pa_n)) AS DOUBLE) / 10 END AS pass_accuracy,
       tackles, yellow_cards, red_cards,
       CAST(sign(score_x) * ((200 * abs(score_x) + 20 * pa_n) // (40 * pa_n)) AS DOUBLE) / 100 AS performance_score,
       CAST(rating_tenths AS DOUBLE) / 10 AS form_rating,
       CASE WHEN rating_tenths >= 80 THEN 'Excellent' WHEN rating_tenths >= 70 THEN 'Very Good'
            WHEN rating_tenths >= 60 THEN 'Good' WHEN rating_tenths >= 50 THEN 'Average'
            ELSE 'Below Average' END AS form_category
FROM s
), ordered AS (
    SELECT player_name, team, position, week, form_category,
           lag(week) OVER w AS previous_week, lag(form_category) OVER w AS previous_category
    FROM form WHERE week IS NOT NULL
    WINDOW w AS (PARTITION BY player_name, team, position ORDER BY week)
)
SELECT player_name, team, position, week, previous_week, previous_category, form_category
FROM ordered WHERE previous_week IS NOT NULL AND form_category IS DISTINCT FROM previous_category

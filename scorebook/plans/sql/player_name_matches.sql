-- All pairs of names compared directly.
WITH names AS (
    SELECT player_name, trim(regexp_replace(strip_accents(lower(player_name)), '\s+', ' ', 'g')) AS form,
           list(DISTINCT team) FILTER (team IS NOT NULL) AS teams
    FROM player_match_stats WHERE player_name IS NOT NULL GROUP BY player_name
)
SELECT a.player_name AS name_a, b.player_name AS name_b, CAST(levenshtein(a.form, b.form) AS INTEGER) AS edits,
       coalesce(list_has_any(a.teams, b.teams), false) AS shared_team
FROM names a JOIN names b ON a.player_name < b.player_name AND abs(length(a.form) - length(b.form)) <= 1
WHERE a.form != '' AND b.form != '' AND levenshtein(a.form, b.form) <= 1

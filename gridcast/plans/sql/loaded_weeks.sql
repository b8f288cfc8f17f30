-- Weeks present in the raw plays (no preseason), with distinct games and rows.
SELECT league_id, season, week, count(DISTINCT game_id) AS games, count(*) AS plays
FROM plays WHERE season_type <> 'PRE' GROUP BY ALL

-- One row per play, player and role from the participant columns of the loaded plays.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, s.game_type,
           row_number() OVER (PARTITION BY p.game_id, p.play_id ORDER BY p.ingested_at DESC) AS rn
    FROM plays p JOIN sched s ON p.game_id = s.game_id
    WHERE p.season_type <> 'PRE'
  ) WHERE rn = 1
),
r AS (
  SELECT game_id, play_id, passer_player_id AS player_id, 'passer' AS role, passer_player_name AS player_name, season, week, game_type FROM lp
  UNION ALL SELECT game_id, play_id, rusher_player_id, 'rusher', rusher_player_name, season, week, game_type FROM lp
  UNION ALL SELECT game_id, play_id, receiver_player_id, 'receiver', receiver_player_name, season, week, game_type FROM lp
  UNION ALL SELECT game_id, play_id, kicker_player_id, 'kicker', kicker_player_name, season, week, game_type FROM lp
  UNION ALL SELECT game_id, play_id, fantasy_player_id, 'fantasy', fantasy_player_name, season, week, game_type FROM lp)
SELECT game_id, play_id, player_id, role, any_value(player_name) AS player_name, any_value(season) AS season,
       any_value(week) AS week, any_value(game_type) AS game_type
FROM r WHERE player_id IS NOT NULL GROUP BY game_id, play_id, player_id, role

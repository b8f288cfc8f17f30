-- Key values occurring more than once in the raw tables, and the surplus rows.
WITH k AS (
  SELECT 'games' AS table_name, 'game_id' AS key_columns, count(*) AS n FROM games GROUP BY game_id
  UNION ALL SELECT 'plays', 'game_id,play_id', count(*) FROM plays GROUP BY game_id, play_id
  UNION ALL SELECT 'rosters', 'season,gsis_id,week,team', count(*) FROM rosters GROUP BY season, gsis_id, week, team
  UNION ALL SELECT 'pick_log', 'prediction_id', count(*) FROM pick_log GROUP BY prediction_id)
SELECT table_name, key_columns, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS duplicate_rows
FROM k GROUP BY table_name, key_columns

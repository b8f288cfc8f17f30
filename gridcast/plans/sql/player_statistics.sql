-- Per season, team and position: roster rows, distinct and active players, mean jersey number.
WITH sp AS (
  SELECT * FROM (
    SELECT gsis_id AS player_id, season, week, team, position, jersey_number, status = 'ACT' AS is_active,
           row_number() OVER (PARTITION BY gsis_id, season, week ORDER BY ingested_at DESC) AS rn
    FROM rosters WHERE gsis_id IS NOT NULL AND season BETWEEN 1999 AND 2030) WHERE rn = 1)
SELECT season, team, position, count(*) AS total_players, count(DISTINCT player_id) AS unique_players,
       count(*) FILTER (WHERE is_active) AS active_players, avg(jersey_number) AS avg_jersey_number,
       count(*) FILTER (WHERE is_active) / count(*) AS active_rate
FROM sp GROUP BY season, team, position

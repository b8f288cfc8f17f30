-- Roster rows, one per season, player, week and team (latest delivery wins).
SELECT season, gsis_id, week, team, league_id, position, jersey_number, status, full_name FROM (
  SELECT *, row_number() OVER (PARTITION BY season, gsis_id, week, team ORDER BY ingested_at DESC) AS rn FROM rosters)
WHERE rn = 1

-- Teams as delivered, one row per season and code (latest delivery wins).
SELECT season, team, league_id, team_id, "full", location, nickname FROM (
  SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY ingested_at DESC) AS rn FROM teams) WHERE rn = 1

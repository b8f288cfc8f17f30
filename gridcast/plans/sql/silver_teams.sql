-- Clean teams: normalized codes, valid seasons, one row per season and code preferring a named row.
SELECT season, team, league_id, team_id, "full", location, nickname FROM (
  SELECT season, upper(trim(team)) AS team, league_id, team_id, "full", location, nickname,
         row_number() OVER (PARTITION BY season, upper(trim(team)) ORDER BY ("full" IS NOT NULL) DESC) AS rn
  FROM teams WHERE team IS NOT NULL AND season BETWEEN 1999 AND 2030)
WHERE rn = 1

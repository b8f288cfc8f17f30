-- Feed team names mapped to codes by exact full name within the league's latest team season.
WITH st AS (
  SELECT * FROM (
    SELECT season, upper(trim(team)) AS team, league_id, "full",
           row_number() OVER (PARTITION BY season, upper(trim(team)) ORDER BY ("full" IS NOT NULL) DESC) AS rn
    FROM teams WHERE team IS NOT NULL AND season BETWEEN 1999 AND 2030) WHERE rn = 1),
latest AS (SELECT league_id, max(season) AS season FROM st GROUP BY league_id),
nm AS (SELECT st.league_id, st."full" AS name, st.team AS code FROM st JOIN latest USING (league_id, season)
       WHERE st."full" IS NOT NULL),
names AS (SELECT DISTINCT league_id, home_team AS name FROM odds_feed UNION SELECT DISTINCT league_id, away_team FROM odds_feed)
SELECT n.league_id, n.name, nm.code, nm.code IS NULL AS unknown
FROM names n LEFT JOIN nm ON n.league_id = nm.league_id AND n.name = nm.name

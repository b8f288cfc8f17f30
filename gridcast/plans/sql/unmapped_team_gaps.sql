-- Feed events naming a team that maps to no code, with the raw names of the latest snapshot.
WITH st AS (
  SELECT * FROM (
    SELECT season, upper(trim(team)) AS team, league_id, "full",
           row_number() OVER (PARTITION BY season, upper(trim(team)) ORDER BY ("full" IS NOT NULL) DESC) AS rn
    FROM teams WHERE team IS NOT NULL AND season BETWEEN 1999 AND 2030) WHERE rn = 1),
latest_teams AS (SELECT league_id, max(season) AS season FROM st GROUP BY league_id),
nm AS (SELECT st.league_id, st."full" AS name, st.team AS code FROM st JOIN latest_teams USING (league_id, season)
       WHERE st."full" IS NOT NULL),
f AS (SELECT row_number() OVER () AS rid, * FROM odds_feed),
bad AS (SELECT f.* FROM f LEFT JOIN nm h ON f.league_id = h.league_id AND f.home_team = h.name
        LEFT JOIN nm a ON f.league_id = a.league_id AND f.away_team = a.name
        WHERE h.code IS NULL OR a.code IS NULL)
SELECT id AS game_id, CAST(NULL AS BIGINT) AS season, CAST(NULL AS BIGINT) AS week,
       arg_max(home_team, (fetched_at, rid)) AS home_team, arg_max(away_team, (fetched_at, rid)) AS away_team,
       'unmapped_team_name' AS gap_reason
FROM bad GROUP BY id

-- Feed rows with both names mapped, matched to a scheduled game by teams and New York date.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), st AS (
  SELECT * FROM (
    SELECT season, upper(trim(team)) AS team, league_id, "full",
           row_number() OVER (PARTITION BY season, upper(trim(team)) ORDER BY ("full" IS NOT NULL) DESC) AS rn
    FROM teams WHERE team IS NOT NULL AND season BETWEEN 1999 AND 2030) WHERE rn = 1),
latest_teams AS (SELECT league_id, max(season) AS season FROM st GROUP BY league_id),
nm AS (SELECT st.league_id, st."full" AS name, st.team AS code FROM st JOIN latest_teams USING (league_id, season)
       WHERE st."full" IS NOT NULL), feed AS (
  SELECT row_number() OVER () AS rid, *,
         strftime(timezone('America/New_York', try_cast(commence_time AS TIMESTAMPTZ)), '%Y-%m-%d') AS local_day
  FROM odds_feed),
mapped AS (
  SELECT f.*, h.code AS home_code, a.code AS away_code FROM feed f
  JOIN nm h ON f.league_id = h.league_id AND f.home_team = h.name
  JOIN nm a ON f.league_id = a.league_id AND f.away_team = a.name),
cand AS (
  SELECT m.rid, s.game_id,
         row_number() OVER (PARTITION BY m.rid ORDER BY coalesce(s.gameday = m.local_day, false) DESC,
                            s.season, s.week, s.game_id) AS rk
  FROM mapped m JOIN sched s ON m.league_id = s.league_id AND m.home_code = s.home_team AND m.away_code = s.away_team),
matched AS (
  SELECT m.*, c.game_id FROM mapped m LEFT JOIN cand c ON m.rid = c.rid AND c.rk = 1)
SELECT id, fetched_at, league_id, away_code AS away_team, home_code AS home_team, game_id, local_day AS gameday
FROM matched

-- Each league's prior-season plays of games not replayed this season, plus all current-season plays.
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
cur AS (SELECT league_id, max(season) AS season FROM sched WHERE season BETWEEN 1999 AND 2030 GROUP BY league_id),
now AS (SELECT lp.* FROM lp JOIN cur ON lp.league_id = cur.league_id AND lp.season = cur.season),
before AS (SELECT lp.* FROM lp JOIN cur ON lp.league_id = cur.league_id AND lp.season = cur.season - 1
           WHERE NOT EXISTS (SELECT 1 FROM now n WHERE n.league_id = lp.league_id AND n.game_id = lp.game_id))
SELECT game_id, play_id, season, week FROM now
UNION ALL
SELECT game_id, play_id, season, week FROM before

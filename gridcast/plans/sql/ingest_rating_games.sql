-- Rating-based game lines of each league's current season, numbers parsed, one row per game.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
),
cur AS (SELECT league_id, max(season) AS season FROM sched WHERE season BETWEEN 1999 AND 2030 GROUP BY league_id),
rg AS (
  SELECT row_number() OVER () AS rid, game_id, league_id,
         CASE WHEN regexp_matches(game_id, '^\d{4}_') THEN CAST(substr(game_id, 1, 4) AS BIGINT) END AS season,
         CASE WHEN regexp_full_match(trim(nfelo_home_line_close), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(nfelo_home_line_close) AS DOUBLE) END AS nfelo_home_line_close,
         CASE WHEN regexp_full_match(trim(starting_nfelo_home), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(starting_nfelo_home) AS DOUBLE) END AS starting_nfelo_home,
         CASE WHEN regexp_full_match(trim(starting_nfelo_away), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(starting_nfelo_away) AS DOUBLE) END AS starting_nfelo_away,
         CASE WHEN regexp_full_match(trim(nfelo_home_probability_close), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(nfelo_home_probability_close) AS DOUBLE) END AS nfelo_home_probability_close
  FROM rating_games),
last AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY rid DESC) AS rn FROM rg) WHERE rn = 1)
SELECT l.game_id, l.league_id, l.season, l.nfelo_home_line_close, l.starting_nfelo_home, l.starting_nfelo_away,
       l.nfelo_home_probability_close
FROM last l JOIN cur ON l.league_id = cur.league_id AND l.season = cur.season

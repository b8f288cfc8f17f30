-- Power-rating snapshot per team for every week 0-22 of each rated season and the season after.
WITH r AS (
  SELECT row_number() OVER () AS rid, league_id, season, week,
         CASE upper(trim(team)) WHEN 'OAK' THEN 'LV' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' ELSE upper(trim(team)) END AS team,
         CASE WHEN regexp_full_match(trim(nfelo), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(nfelo) AS DOUBLE) END AS nfelo
  FROM rating_weeks),
rated AS (SELECT * FROM r WHERE nfelo IS NOT NULL),
weeks AS (SELECT DISTINCT league_id, season, week FROM rated),
smax AS (SELECT league_id, season, max(week) AS max_week FROM weeks GROUP BY ALL),
bounds AS (SELECT league_id, min(season) AS lo, max(season) + 1 AS hi FROM rated GROUP BY league_id),
targets AS (SELECT b.league_id, s.season AS target_season, w.week AS target_week
            FROM bounds b, range(0, 23) w(week), LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS season) s),
chosen AS (
  SELECT t.*, coalesce(e.season, c.season, p.season) AS season, coalesce(e.week, c.max_week, p.max_week) AS week
  FROM targets t
  LEFT JOIN weeks e ON e.league_id = t.league_id AND e.season = t.target_season AND e.week = t.target_week
  LEFT JOIN smax c ON c.league_id = t.league_id AND c.season = t.target_season
  LEFT JOIN smax p ON p.league_id = t.league_id AND p.season = t.target_season - 1),
last AS (SELECT league_id, season, week, team, arg_max(nfelo, rid) AS nfelo FROM rated GROUP BY ALL)
SELECT c.league_id, c.target_season, c.target_week, l.team, c.season, c.week, l.nfelo
FROM chosen c JOIN last l ON l.league_id = c.league_id AND l.season = c.season AND l.week = c.week

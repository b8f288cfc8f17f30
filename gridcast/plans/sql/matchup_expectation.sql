-- Expected points of each upcoming game from both teams' prior-season scoring profiles.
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
), res AS (
  SELECT game_id, any_value(league_id) AS league_id, any_value(season) AS season, any_value(week) AS week,
         any_value(home_team) AS home_team, any_value(away_team) AS away_team,
         max(total_home_score) AS home_score, max(total_away_score) AS away_score
  FROM lp GROUP BY game_id
  HAVING max(total_home_score) IS NOT NULL AND max(total_away_score) IS NOT NULL
), sides AS (
  SELECT league_id, season, home_team AS team, home_score AS pf, away_score AS pa FROM res
  UNION ALL
  SELECT league_id, season, away_team AS team, away_score AS pf, home_score AS pa FROM res
), prof AS (
  SELECT league_id, season, team, count(*) AS games, avg(pf) AS pf_mean, avg(pa) AS pa_mean,
         CASE WHEN count(*) = 1 THEN 10.0 ELSE stddev_samp(pf) END AS pf_std,
         CASE WHEN count(*) = 1 THEN 10.0 ELSE stddev_samp(pa) END AS pa_std
  FROM sides GROUP BY league_id, season, team
),
odds AS (SELECT * FROM sched WHERE spread_line IS NOT NULL AND total_line IS NOT NULL
         AND away_moneyline IS NOT NULL AND home_moneyline IS NOT NULL),
nw AS (SELECT league_id, season, min(week) AS week FROM sched WHERE home_score IS NULL AND away_score IS NULL GROUP BY ALL),
cur AS (SELECT league_id, max(season) AS season FROM nw GROUP BY league_id),
slate AS (
  SELECT o.* FROM odds o JOIN nw ON o.league_id = nw.league_id AND o.season = nw.season AND o.week = nw.week
  JOIN cur ON cur.league_id = nw.league_id AND cur.season = nw.season
  WHERE o.home_score IS NULL AND o.away_score IS NULL AND o.home_team IS NOT NULL AND o.away_team IS NOT NULL)
SELECT s.game_id,
       (coalesce(h.pf_mean, 22.5) + coalesce(a.pa_mean, 22.5)) / 2 + 2.5 AS proj_home,
       (coalesce(a.pf_mean, 22.5) + coalesce(h.pa_mean, 22.5)) / 2 AS proj_away,
       (coalesce(h.pf_std, 10.0) + coalesce(a.pa_std, 10.0)) / 2 AS home_std,
       (coalesce(a.pf_std, 10.0) + coalesce(h.pa_std, 10.0)) / 2 AS away_std,
       coalesce(h.games, 0) AS home_profile_games, coalesce(a.games, 0) AS away_profile_games
FROM slate s
LEFT JOIN prof h ON h.league_id = s.league_id AND h.season = s.season - 1 AND h.team = s.home_team
LEFT JOIN prof a ON a.league_id = s.league_id AND a.season = s.season - 1 AND a.team = s.away_team

-- Games, mean and sample deviation of points for and against per team and season.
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
)
SELECT * FROM prof

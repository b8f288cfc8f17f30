-- Points for and against relative to the league mean over the latest season's loaded weeks.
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
),
lw AS (SELECT DISTINCT league_id, season, week FROM plays WHERE season_type <> 'PRE'),
cur AS (SELECT lw.* FROM lw JOIN (SELECT league_id, max(season) AS season FROM lw GROUP BY league_id) m USING (league_id, season)),
r AS (SELECT res.* FROM res JOIN cur USING (league_id, season, week)),
sides AS (SELECT league_id, home_team AS team, home_score AS pf, away_score AS pa FROM r
          UNION ALL SELECT league_id, away_team, away_score, home_score FROM r),
ts AS (SELECT league_id, team, avg(pf) AS pf, avg(pa) AS pa FROM sides GROUP BY league_id, team)
SELECT league_id, team, round_even(round_even(pf - avg(pf) OVER (PARTITION BY league_id), 9), 2) AS net_offensive,
       round_even(round_even(avg(pa) OVER (PARTITION BY league_id) - pa, 9), 2) AS net_defensive
FROM ts

-- Final score of each game: the maximum running score of each side over its plays.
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
)
SELECT game_id, league_id, season, week, home_team, away_team, home_score, away_score FROM res

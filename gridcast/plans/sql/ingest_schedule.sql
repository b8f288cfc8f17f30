-- Counted games, one row per game_id (latest delivery wins), with the run's ingestion time.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT game_id, league_id, season, game_type, week, gameday, away_team, home_team, away_score, home_score,
       spread_line, total_line, away_moneyline, home_moneyline, div_game, roof, temp, wind
FROM sched

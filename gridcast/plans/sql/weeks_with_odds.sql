-- Regular-season weeks 1-18 that have both scheduled games and closing odds.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT DISTINCT league_id, season, week FROM sched
WHERE game_type = 'REG' AND week BETWEEN 1 AND 18 AND spread_line IS NOT NULL AND total_line IS NOT NULL
  AND away_moneyline IS NOT NULL AND home_moneyline IS NOT NULL

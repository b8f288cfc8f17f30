-- Lowest week of each league and season that still has an unplayed game.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT league_id, season, min(week) AS next_week FROM sched
WHERE home_score IS NULL AND away_score IS NULL GROUP BY ALL

-- Clean closing odds per game and bookmaker with market presence flags.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), odds AS (SELECT *, 'nflverse' AS bookmaker FROM sched WHERE spread_line IS NOT NULL AND total_line IS NOT NULL
         AND away_moneyline IS NOT NULL AND home_moneyline IS NOT NULL)
SELECT game_id, bookmaker, season, week,
       CASE WHEN regexp_full_match(gameday, '\d{4}-\d{2}-\d{2}') THEN try_cast(gameday AS DATE) END AS gameday,
       spread_line, total_line, spread_line IS NOT NULL AS has_spread, total_line IS NOT NULL AS has_total,
       (home_moneyline IS NOT NULL OR away_moneyline IS NOT NULL) AS has_moneyline
FROM odds WHERE game_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL

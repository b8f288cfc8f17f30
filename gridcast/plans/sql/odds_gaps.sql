-- Counted games without full closing odds, labelled no_odds or partial_odds.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT game_id, season, week, game_type, gameday, home_team, away_team,
       CASE WHEN spread_line IS NULL AND total_line IS NULL AND away_moneyline IS NULL AND home_moneyline IS NULL
             AND away_spread_odds IS NULL AND home_spread_odds IS NULL AND under_odds IS NULL AND over_odds IS NULL
            THEN 'no_odds' ELSE 'partial_odds' END AS gap_reason
FROM sched
WHERE spread_line IS NULL OR total_line IS NULL OR away_moneyline IS NULL OR home_moneyline IS NULL

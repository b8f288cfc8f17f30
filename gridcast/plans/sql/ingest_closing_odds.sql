-- Closing odds of counted games that carry a spread, a total and both moneylines.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT game_id, league_id, season, week, game_type, gameday, home_team, away_team, spread_line, total_line,
       away_moneyline, home_moneyline, away_spread_odds, home_spread_odds, under_odds, over_odds,
       'nflverse' AS source, 'nflverse' AS bookmaker
FROM sched
WHERE spread_line IS NOT NULL AND total_line IS NOT NULL AND away_moneyline IS NOT NULL AND home_moneyline IS NOT NULL

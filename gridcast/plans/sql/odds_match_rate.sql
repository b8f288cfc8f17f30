-- Share of counted games with full closing odds, per league overall and per season.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
),
g AS (SELECT league_id, season, game_id,
             (spread_line IS NOT NULL AND total_line IS NOT NULL AND away_moneyline IS NOT NULL
              AND home_moneyline IS NOT NULL) AS full_odds FROM sched),
per AS (SELECT league_id, season, count(DISTINCT game_id) AS games,
               count(DISTINCT game_id) FILTER (WHERE full_odds) AS matched FROM g GROUP BY ALL
        UNION ALL
        SELECT league_id, NULL, count(DISTINCT game_id), count(DISTINCT game_id) FILTER (WHERE full_odds)
        FROM g GROUP BY league_id)
SELECT league_id, season, games, matched, CASE WHEN games = 0 THEN 0.0 ELSE matched / games END AS rate FROM per

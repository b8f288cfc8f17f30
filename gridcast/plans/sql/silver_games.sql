-- Clean games: valid ids, teams and seasons, one row per game, typed date and score columns.
WITH sg AS (
  SELECT game_id, league_id, season, week, game_type,
         CASE WHEN regexp_full_match(gameday, '\d{4}-\d{2}-\d{2}') THEN try_cast(gameday AS DATE) END AS gameday,
         home_team, away_team, home_score, away_score, home_score + away_score AS total_score,
         home_score - away_score AS point_differential
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn FROM games
        WHERE game_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND season BETWEEN 1999 AND 2030)
  WHERE rn = 1
)
SELECT * FROM sg

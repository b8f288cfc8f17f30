-- Per scored game: mean closing lines over books, book count and upset, cover and over/under flags.
WITH sg AS (
  SELECT game_id, league_id, season, week, game_type,
         CASE WHEN regexp_full_match(gameday, '\d{4}-\d{2}-\d{2}') THEN try_cast(gameday AS DATE) END AS gameday,
         home_team, away_team, home_score, away_score, home_score + away_score AS total_score,
         home_score - away_score AS point_differential
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn FROM games
        WHERE game_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND season BETWEEN 1999 AND 2030)
  WHERE rn = 1
), sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), odds AS (SELECT *, 'nflverse' AS bookmaker FROM sched WHERE spread_line IS NOT NULL AND total_line IS NOT NULL
         AND away_moneyline IS NOT NULL AND home_moneyline IS NOT NULL),
so AS (SELECT game_id, avg(spread_line) AS avg_spread, avg(total_line) AS avg_total, count(*) AS book_count
       FROM odds WHERE home_team IS NOT NULL AND away_team IS NOT NULL GROUP BY game_id)
SELECT g.game_id, g.season, g.week, g.home_team, g.away_team, g.total_score, g.point_differential,
       so.avg_spread, so.avg_total, coalesce(so.book_count, 0) AS book_count,
       coalesce((so.avg_spread > 0 AND g.point_differential > 0) OR (so.avg_spread < 0 AND g.point_differential < 0), false) AS is_upset,
       abs(g.point_differential) > abs(so.avg_spread) AS beat_spread,
       CASE WHEN g.total_score > so.avg_total THEN 'Over' WHEN g.total_score < so.avg_total THEN 'Under' ELSE 'Push' END AS ou_result
FROM sg g LEFT JOIN so USING (game_id)
WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL

-- Each league's next week of unplayed games with closing lines.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), odds AS (SELECT *, 'nflverse' AS bookmaker FROM sched WHERE spread_line IS NOT NULL AND total_line IS NOT NULL
         AND away_moneyline IS NOT NULL AND home_moneyline IS NOT NULL),
nw AS (SELECT league_id, season, min(week) AS week FROM sched WHERE home_score IS NULL AND away_score IS NULL GROUP BY ALL),
cur AS (SELECT league_id, max(season) AS season FROM nw GROUP BY league_id)
SELECT o.game_id, o.league_id, o.season, o.week, o.home_team, o.away_team, o.spread_line AS away_spread,
       -o.spread_line AS home_spread, o.total_line
FROM odds o JOIN nw ON o.league_id = nw.league_id AND o.season = nw.season AND o.week = nw.week
JOIN cur ON cur.league_id = nw.league_id AND cur.season = nw.season
WHERE o.home_score IS NULL AND o.away_score IS NULL AND o.home_team IS NOT NULL AND o.away_team IS NOT NULL

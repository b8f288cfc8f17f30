-- Regular-season weeks elapsed as of 2026-11-25 13:00 UTC (a New York date): fully scored weeks, or by calendar.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
),
reg AS (SELECT * FROM sched WHERE game_type = 'REG'),
wk AS (SELECT league_id, season, week, bool_and(home_score IS NOT NULL AND away_score IS NOT NULL) AS done,
              max(try_cast(gameday AS DATE)) AS last_day
       FROM reg GROUP BY ALL),
sc AS (SELECT league_id, season, bool_or(home_score IS NOT NULL AND away_score IS NOT NULL) AS any_scored
       FROM reg GROUP BY ALL)
SELECT wk.league_id, wk.season, wk.week FROM wk JOIN sc USING (league_id, season)
WHERE CASE WHEN sc.any_scored THEN wk.done ELSE wk.last_day < DATE '2026-11-25' END

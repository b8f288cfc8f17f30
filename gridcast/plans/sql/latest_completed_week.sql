-- Highest fully scored week per league and season, with the league's latest season with a result.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
),
wk AS (SELECT league_id, season, week, bool_and(home_score IS NOT NULL AND away_score IS NOT NULL) AS done
       FROM sched GROUP BY ALL),
lw AS (SELECT league_id, season, max(week) AS latest_completed_week FROM wk WHERE done GROUP BY ALL),
ls AS (SELECT league_id, max(season) AS latest_season_with_result FROM sched
       WHERE home_score IS NOT NULL OR away_score IS NOT NULL GROUP BY ALL)
SELECT lw.league_id, lw.season, lw.latest_completed_week, ls.latest_season_with_result
FROM lw LEFT JOIN ls USING (league_id)

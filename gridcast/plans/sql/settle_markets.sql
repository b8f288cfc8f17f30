-- Winner, spread result and total result of each scored game against its closing lines.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT game_id,
       CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team ELSE 'TIE' END AS winner,
       CASE WHEN spread_line IS NULL THEN NULL WHEN home_score - away_score - spread_line > 0 THEN 'home'
            WHEN home_score - away_score - spread_line < 0 THEN 'away' ELSE 'push' END AS spread_result,
       CASE WHEN total_line IS NULL THEN NULL WHEN home_score + away_score > total_line THEN 'over'
            WHEN home_score + away_score < total_line THEN 'under' ELSE 'push' END AS total_result
FROM sched WHERE home_score IS NOT NULL AND away_score IS NOT NULL

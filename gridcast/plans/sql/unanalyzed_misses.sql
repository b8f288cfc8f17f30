-- Grades without a root-cause row, against a root-cause log holding the 2025 season's misses.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), graded AS (
  SELECT p.*, coalesce(p.model_id, 'monte_carlo') AS model, s.home_team AS s_home, s.away_team AS s_away,
         s.home_score, s.away_score, s.spread_line AS s_spread, s.total_line AS s_total, s.game_type AS s_type,
         CASE WHEN s.spread_line IS NULL THEN NULL WHEN s.home_score - s.away_score - s.spread_line > 0 THEN 'home'
              WHEN s.home_score - s.away_score - s.spread_line < 0 THEN 'away' ELSE 'push' END AS sr,
         CASE WHEN s.total_line IS NULL THEN NULL WHEN s.home_score + s.away_score > s.total_line THEN 'over'
              WHEN s.home_score + s.away_score < s.total_line THEN 'under' ELSE 'push' END AS tr
  FROM (SELECT DISTINCT * FROM pick_log) p JOIN sched s ON p.game_id = s.game_id
  WHERE s.home_score IS NOT NULL AND s.away_score IS NOT NULL
),
grades AS (
  SELECT prediction_id AS grade_id, prediction_id, game_id, model AS model_id, league_id, season, week,
         spread_pick, total_pick, spread_confidence, total_confidence,
         CASE WHEN sr = 'push' OR spread_side IS NULL THEN NULL ELSE spread_side = sr END AS spread_correct,
         CASE WHEN tr = 'push' OR total_pick IS NULL THEN NULL ELSE lower(total_pick) = tr END AS total_correct
  FROM graded
), missed AS (
  SELECT *, CASE WHEN spread_correct = false AND total_correct = false THEN 'spread,total'
                 WHEN spread_correct = false THEN 'spread' ELSE 'total' END AS miss_types
  FROM grades WHERE spread_correct = false OR total_correct = false
)
SELECT g.grade_id,
       CASE WHEN g.grade_id IN (SELECT grade_id FROM missed) THEN 'eligible' ELSE 'skipped_not_miss' END AS label
FROM (SELECT DISTINCT grade_id FROM grades) g
WHERE g.grade_id NOT IN (SELECT grade_id FROM missed WHERE season = 2025)

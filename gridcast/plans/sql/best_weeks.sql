-- Ten best regular-season weeks by over/under accuracy.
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
         s_type AS game_type, gameday, away_abbr, home_abbr, spread_pick, total_pick, spread_confidence, total_confidence,
         CASE WHEN home_score > away_score THEN s_home WHEN away_score > home_score THEN s_away ELSE 'TIE' END AS actual_winner,
         sr AS actual_spread_result, tr AS actual_total_result,
         CASE WHEN sr = 'push' OR spread_side IS NULL THEN NULL ELSE spread_side = sr END AS spread_correct,
         CASE WHEN tr = 'push' OR total_pick IS NULL THEN NULL ELSE lower(total_pick) = tr END AS total_correct,
         sr = 'push' AS spread_push, tr = 'push' AS total_push,
         round_even(proj_away_score - away_score, 2) AS away_score_error,
         round_even(proj_home_score - home_score, 2) AS home_score_error,
         round_even(coalesce(proj_total, proj_home_score + proj_away_score) - (home_score + away_score), 2) AS total_error
  FROM graded
),
m AS (SELECT season, week,
             100.0 * count(*) FILTER (WHERE total_correct) / nullif(count(total_correct), 0) AS ou_pct,
             100.0 * count(*) FILTER (WHERE spread_correct) / nullif(count(spread_correct), 0) AS ats_pct
      FROM grades WHERE game_type = 'REG' GROUP BY season, week)
SELECT CAST(row_number() OVER (ORDER BY ou_pct DESC NULLS LAST, ats_pct DESC NULLS LAST, season DESC, week DESC) AS INTEGER) AS rank,
       season, week, ou_pct, ats_pct
FROM m QUALIFY rank <= 10

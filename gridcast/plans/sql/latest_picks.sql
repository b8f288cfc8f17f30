-- The pick board: newest Monte Carlo prediction per game.
WITH board AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY predicted_at::TIMESTAMPTZ DESC, ingested_at DESC, prediction_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM pick_log) WHERE coalesce(model_id, 'monte_carlo') = 'monte_carlo'
  ) WHERE rn = 1
)
SELECT game_id, prediction_id, spread_pick, spread_confidence, total_pick, total_confidence FROM board

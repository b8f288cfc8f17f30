-- Newest prediction per game and model.
SELECT game_id, model AS model_id, prediction_id, predicted_at FROM (
  SELECT *, coalesce(model_id, 'monte_carlo') AS model,
         row_number() OVER (PARTITION BY game_id, coalesce(model_id, 'monte_carlo')
                            ORDER BY predicted_at::TIMESTAMPTZ DESC, ingested_at DESC, prediction_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM pick_log)) WHERE rn = 1

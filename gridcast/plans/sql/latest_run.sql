-- Latest Monte Carlo prediction run per league, season and week (any model's when it has none).
SELECT league_id, season, week,
       arg_max(prediction_run_id, (coalesce(model_id, 'monte_carlo') = 'monte_carlo', predicted_at::TIMESTAMPTZ, prediction_run_id))
         AS prediction_run_id
FROM pick_log GROUP BY league_id, season, week

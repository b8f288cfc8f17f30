-- Per prediction run: rows, models, mean confidences and first prediction time.
SELECT prediction_run_id, count(*) AS rows, count(DISTINCT coalesce(model_id, 'monte_carlo')) AS models,
       avg(spread_confidence) AS mean_spread_confidence, avg(total_confidence) AS mean_total_confidence,
       arg_min(predicted_at, predicted_at::TIMESTAMPTZ) AS predicted_at
FROM (SELECT DISTINCT * FROM pick_log) GROUP BY prediction_run_id

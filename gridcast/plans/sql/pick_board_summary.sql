-- Board games per league and picks at or above the stored threshold.
WITH board AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY predicted_at::TIMESTAMPTZ DESC, ingested_at DESC, prediction_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM pick_log) WHERE coalesce(model_id, 'monte_carlo') = 'monte_carlo'
  ) WHERE rn = 1
)
SELECT league_id, count(*) AS games,
       count(*) FILTER (WHERE spread_confidence >= coalesce(pick_threshold, 0.55)) AS spread_picks,
       count(*) FILTER (WHERE total_confidence >= coalesce(pick_threshold, 0.55)) AS total_picks,
       count(*) FILTER (WHERE spread_confidence >= coalesce(pick_threshold, 0.55)
                        OR total_confidence >= coalesce(pick_threshold, 0.55)) AS highlighted
FROM board GROUP BY league_id

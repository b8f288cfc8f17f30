-- Top eight board picks per league with either confidence at least 0.55.
WITH board AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY predicted_at::TIMESTAMPTZ DESC, ingested_at DESC, prediction_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM pick_log) WHERE coalesce(model_id, 'monte_carlo') = 'monte_carlo'
  ) WHERE rn = 1
)
SELECT league_id, CAST(row_number() OVER (PARTITION BY league_id ORDER BY spread_confidence DESC NULLS LAST,
                                          total_confidence DESC NULLS LAST, game_id) AS INTEGER) AS rank,
       game_id, spread_confidence, total_confidence
FROM board WHERE spread_confidence >= 0.55 OR total_confidence >= 0.55
QUALIFY rank <= 8

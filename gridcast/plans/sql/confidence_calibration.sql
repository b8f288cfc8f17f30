-- Hit rate of graded picks per model, market and 0.05-wide confidence bucket.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
),
g AS (
  SELECT p.*, coalesce(p.model_id, 'monte_carlo') AS model,
         CASE WHEN s.spread_line IS NULL THEN NULL WHEN s.home_score - s.away_score - s.spread_line > 0 THEN 'home'
              WHEN s.home_score - s.away_score - s.spread_line < 0 THEN 'away' ELSE 'push' END AS sr,
         CASE WHEN s.total_line IS NULL THEN NULL WHEN s.home_score + s.away_score > s.total_line THEN 'over'
              WHEN s.home_score + s.away_score < s.total_line THEN 'under' ELSE 'push' END AS tr
  FROM (SELECT DISTINCT * FROM pick_log) p JOIN sched s ON p.game_id = s.game_id
  WHERE s.home_score IS NOT NULL AND s.away_score IS NOT NULL
),
picks AS (
  SELECT model AS model_id, 'spread' AS market, spread_confidence AS confidence, spread_side = sr AS correct
  FROM g WHERE sr <> 'push' AND spread_side IS NOT NULL AND spread_confidence IS NOT NULL
  UNION ALL
  SELECT model, 'total', total_confidence, lower(total_pick) = tr
  FROM g WHERE tr <> 'push' AND total_pick IS NOT NULL AND total_confidence IS NOT NULL
)
SELECT model_id, market, floor(round_even(confidence * 10000, 0) / 500) * 500 / 10000 AS bucket, count(*) AS picks,
       count(*) FILTER (WHERE correct) AS hits, count(*) FILTER (WHERE correct) / count(*) AS hit_rate,
       avg(confidence) AS mean_confidence
FROM picks GROUP BY ALL

-- Prediction rows per league, season and week, flagging each league's latest week.
SELECT league_id, season, week, count(*) AS rows,
       (season, week) = max((season, week)) OVER (PARTITION BY league_id) AS is_latest
FROM pick_log GROUP BY league_id, season, week

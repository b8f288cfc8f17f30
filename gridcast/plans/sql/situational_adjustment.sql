-- Points adjustment per game for division games, closed roofs and cold or windy weather.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
)
SELECT game_id,
       (CASE WHEN div_game = 1 THEN -1.0 ELSE 0.0 END)
       + CASE WHEN lower(roof) IN ('dome', 'closed') THEN 1.5
              ELSE (CASE WHEN temp < 40 THEN -2.0 ELSE 0.0 END) + (CASE WHEN wind >= 15 THEN -1.0 ELSE 0.0 END) END
         AS situational_adj
FROM sched

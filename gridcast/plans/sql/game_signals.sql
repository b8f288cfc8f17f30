-- Per scheduled game: play count, and turnovers and summed EPA of each side.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
),
lp AS (SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.game_id, p.play_id ORDER BY p.ingested_at DESC) AS rn
    FROM plays p JOIN sched s ON p.game_id = s.game_id WHERE p.season_type <> 'PRE') WHERE rn = 1),
side AS (SELECT game_id, posteam, CAST(sum(coalesce(interception, 0) + coalesce(fumble_lost, 0)) AS BIGINT) AS tov,
                round_even(sum(epa), 2) AS epa FROM lp GROUP BY game_id, posteam),
cnt AS (SELECT game_id, count(*) AS n FROM lp GROUP BY game_id)
SELECT s.game_id, coalesce(c.n, 0) AS game_play_count,
       CASE WHEN c.n IS NULL THEN NULL ELSE coalesce(h.tov, 0) END AS game_home_turnovers,
       CASE WHEN c.n IS NULL THEN NULL ELSE coalesce(a.tov, 0) END AS game_away_turnovers,
       h.epa AS game_home_epa, a.epa AS game_away_epa
FROM sched s LEFT JOIN cnt c ON s.game_id = c.game_id
LEFT JOIN side h ON h.game_id = s.game_id AND h.posteam = s.home_team
LEFT JOIN side a ON a.game_id = s.game_id AND a.posteam = s.away_team

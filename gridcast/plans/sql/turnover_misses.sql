-- Missed picks of games in which either side committed three or more turnovers.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), graded AS (
  SELECT p.*, coalesce(p.model_id, 'monte_carlo') AS model, s.home_team AS s_home, s.away_team AS s_away,
         s.home_score, s.away_score, s.spread_line AS s_spread, s.total_line AS s_total, s.game_type AS s_type,
         CASE WHEN s.spread_line IS NULL THEN NULL WHEN s.home_score - s.away_score - s.spread_line > 0 THEN 'home'
              WHEN s.home_score - s.away_score - s.spread_line < 0 THEN 'away' ELSE 'push' END AS sr,
         CASE WHEN s.total_line IS NULL THEN NULL WHEN s.home_score + s.away_score > s.total_line THEN 'over'
              WHEN s.home_score + s.away_score < s.total_line THEN 'under' ELSE 'push' END AS tr
  FROM (SELECT DISTINCT * FROM pick_log) p JOIN sched s ON p.game_id = s.game_id
  WHERE s.home_score IS NOT NULL AND s.away_score IS NOT NULL
),
grades AS (
  SELECT prediction_id AS grade_id, prediction_id, game_id, model AS model_id, league_id, season, week,
         s_type AS game_type, gameday, away_abbr, home_abbr, spread_pick, total_pick, spread_confidence, total_confidence,
         CASE WHEN home_score > away_score THEN s_home WHEN away_score > home_score THEN s_away ELSE 'TIE' END AS actual_winner,
         sr AS actual_spread_result, tr AS actual_total_result,
         CASE WHEN sr = 'push' OR spread_side IS NULL THEN NULL ELSE spread_side = sr END AS spread_correct,
         CASE WHEN tr = 'push' OR total_pick IS NULL THEN NULL ELSE lower(total_pick) = tr END AS total_correct,
         sr = 'push' AS spread_push, tr = 'push' AS total_push,
         round_even(proj_away_score - away_score, 2) AS away_score_error,
         round_even(proj_home_score - home_score, 2) AS home_score_error,
         round_even(coalesce(proj_total, proj_home_score + proj_away_score) - (home_score + away_score), 2) AS total_error
  FROM graded
), missed AS (
  SELECT *, CASE WHEN spread_correct = false AND total_correct = false THEN 'spread,total'
                 WHEN spread_correct = false THEN 'spread' ELSE 'total' END AS miss_types
  FROM grades WHERE spread_correct = false OR total_correct = false
),
lp AS (SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.game_id, p.play_id ORDER BY p.ingested_at DESC) AS rn
    FROM plays p JOIN sched s ON p.game_id = s.game_id WHERE p.season_type <> 'PRE') WHERE rn = 1),
side AS (SELECT game_id, posteam, CAST(sum(coalesce(interception, 0) + coalesce(fumble_lost, 0)) AS BIGINT) AS tov,
                round_even(sum(epa), 2) AS epa FROM lp GROUP BY game_id, posteam),
cnt AS (SELECT game_id, count(*) AS n FROM lp GROUP BY game_id),
sig AS (SELECT s.game_id, CASE WHEN c.n IS NULL THEN NULL ELSE coalesce(h.tov, 0) END AS game_home_turnovers,
               CASE WHEN c.n IS NULL THEN NULL ELSE coalesce(a.tov, 0) END AS game_away_turnovers
        FROM sched s LEFT JOIN cnt c ON s.game_id = c.game_id
        LEFT JOIN side h ON h.game_id = s.game_id AND h.posteam = s.home_team
        LEFT JOIN side a ON a.game_id = s.game_id AND a.posteam = s.away_team)
SELECT m.grade_id, m.game_id, sig.game_home_turnovers, sig.game_away_turnovers
FROM missed m JOIN sig ON m.game_id = sig.game_id
WHERE sig.game_home_turnovers >= 3 OR sig.game_away_turnovers >= 3

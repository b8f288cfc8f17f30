-- Both teams' scoring profiles as known before each scored regular-season game: prior season plus earlier weeks.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, s.game_type,
           row_number() OVER (PARTITION BY p.game_id, p.play_id ORDER BY p.ingested_at DESC) AS rn
    FROM plays p JOIN sched s ON p.game_id = s.game_id
    WHERE p.season_type <> 'PRE'
  ) WHERE rn = 1
), res AS (
  SELECT game_id, any_value(league_id) AS league_id, any_value(season) AS season, any_value(week) AS week,
         any_value(home_team) AS home_team, any_value(away_team) AS away_team,
         max(total_home_score) AS home_score, max(total_away_score) AS away_score
  FROM lp GROUP BY game_id
  HAVING max(total_home_score) IS NOT NULL AND max(total_away_score) IS NOT NULL
),
sides AS (SELECT league_id, season, week, home_team AS team, home_score AS pf, away_score AS pa FROM res
          UNION ALL SELECT league_id, season, week, away_team, away_score, home_score FROM res),
t AS (SELECT game_id, league_id, season AS s, week AS w, home_team, away_team FROM sched
      WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL),
hp AS (SELECT t.game_id, count(x.team) AS games, avg(x.pf) AS pf_mean, avg(x.pa) AS pa_mean FROM t
       LEFT JOIN sides x ON x.league_id = t.league_id AND x.team = t.home_team
        AND (x.season = t.s - 1 OR (x.season = t.s AND x.week < t.w)) GROUP BY t.game_id),
ap AS (SELECT t.game_id, count(x.team) AS games, avg(x.pf) AS pf_mean, avg(x.pa) AS pa_mean FROM t
       LEFT JOIN sides x ON x.league_id = t.league_id AND x.team = t.away_team
        AND (x.season = t.s - 1 OR (x.season = t.s AND x.week < t.w)) GROUP BY t.game_id)
SELECT t.game_id, hp.games AS home_profile_games, hp.pf_mean AS home_profile_pf_mean, hp.pa_mean AS home_profile_pa_mean,
       ap.games AS away_profile_games, ap.pf_mean AS away_profile_pf_mean, ap.pa_mean AS away_profile_pa_mean
FROM t JOIN hp USING (game_id) JOIN ap USING (game_id)

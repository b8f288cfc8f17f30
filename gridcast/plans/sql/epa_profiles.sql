-- Offensive and defensive mean EPA per play per team and season (NULL EPA counted as 0).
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
),
off AS (SELECT league_id, season, posteam AS team, count(*) AS plays, avg(coalesce(epa, 0)) AS off_epa
        FROM lp WHERE posteam IS NOT NULL GROUP BY ALL),
def AS (SELECT league_id, season, defteam AS team, avg(coalesce(epa, 0)) AS def_epa
        FROM lp WHERE defteam IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.league_id, d.league_id) AS league_id, coalesce(o.season, d.season) AS season,
       coalesce(o.team, d.team) AS team, coalesce(o.plays, 0) AS plays, coalesce(o.off_epa, 0) AS off_epa,
       coalesce(d.def_epa, 0) AS def_epa, coalesce(o.off_epa, 0) - coalesce(d.def_epa, 0) AS net_epa
FROM off o FULL OUTER JOIN def d ON o.league_id = d.league_id AND o.season = d.season AND o.team = d.team

-- Per season and team: home and away record, mean scores, win share and points per game.
WITH sg AS (
  SELECT game_id, league_id, season, week, game_type,
         CASE WHEN regexp_full_match(gameday, '\d{4}-\d{2}-\d{2}') THEN try_cast(gameday AS DATE) END AS gameday,
         home_team, away_team, home_score, away_score, home_score + away_score AS total_score,
         home_score - away_score AS point_differential
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn FROM games
        WHERE game_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND season BETWEEN 1999 AND 2030)
  WHERE rn = 1
),
s AS (SELECT * FROM sg WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
h AS (SELECT league_id, season, home_team AS team, count(*) AS home_games, count(*) FILTER (WHERE home_score > away_score) AS home_wins,
             avg(home_score) AS avg_home_score, avg(away_score) AS opp_home FROM s GROUP BY ALL),
a AS (SELECT league_id, season, away_team AS team, count(*) AS away_games, count(*) FILTER (WHERE away_score > home_score) AS away_wins,
             avg(away_score) AS avg_away_score, avg(home_score) AS opp_away FROM s GROUP BY ALL),
j AS (SELECT coalesce(h.league_id, a.league_id) AS league_id, coalesce(h.season, a.season) AS season,
             coalesce(h.team, a.team) AS team, coalesce(home_games, 0) AS home_games, coalesce(home_wins, 0) AS home_wins,
             coalesce(away_games, 0) AS away_games, coalesce(away_wins, 0) AS away_wins,
             avg_home_score, avg_away_score, opp_home, opp_away
      FROM h FULL OUTER JOIN a ON h.league_id = a.league_id AND h.season = a.season AND h.team = a.team)
SELECT league_id, season, team, home_games, home_wins, away_games, away_wins, avg_home_score, avg_away_score,
       home_games + away_games AS total_games, home_wins + away_wins AS total_wins,
       (home_wins + away_wins) / (home_games + away_games) AS win_pct,
       (coalesce(avg_home_score, 0) * home_games + coalesce(avg_away_score, 0) * away_games) / (home_games + away_games) AS points_scored_per_game,
       (coalesce(opp_home, 0) * home_games + coalesce(opp_away, 0) * away_games) / (home_games + away_games) AS points_allowed_per_game,
       (coalesce(avg_home_score, 0) * home_games + coalesce(avg_away_score, 0) * away_games) / (home_games + away_games)
       - (coalesce(opp_home, 0) * home_games + coalesce(opp_away, 0) * away_games) / (home_games + away_games) AS point_diff_per_game
FROM j

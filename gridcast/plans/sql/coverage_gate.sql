-- Share of scheduled regular-season games per league, season and week with a feed odds row.
WITH sched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM games WHERE game_type IN ('REG', 'WC', 'DIV', 'CON', 'SB')
  ) WHERE rn = 1
), st AS (
  SELECT * FROM (
    SELECT season, upper(trim(team)) AS team, league_id, "full",
           row_number() OVER (PARTITION BY season, upper(trim(team)) ORDER BY ("full" IS NOT NULL) DESC) AS rn
    FROM teams WHERE team IS NOT NULL AND season BETWEEN 1999 AND 2030) WHERE rn = 1),
latest_teams AS (SELECT league_id, max(season) AS season FROM st GROUP BY league_id),
nm AS (SELECT st.league_id, st."full" AS name, st.team AS code FROM st JOIN latest_teams USING (league_id, season)
       WHERE st."full" IS NOT NULL), feed AS (
  SELECT row_number() OVER () AS rid, *,
         strftime(timezone('America/New_York', try_cast(commence_time AS TIMESTAMPTZ)), '%Y-%m-%d') AS local_day
  FROM odds_feed),
mapped AS (
  SELECT f.*, h.code AS home_code, a.code AS away_code FROM feed f
  JOIN nm h ON f.league_id = h.league_id AND f.home_team = h.name
  JOIN nm a ON f.league_id = a.league_id AND f.away_team = a.name),
cand AS (
  SELECT m.rid, s.game_id,
         row_number() OVER (PARTITION BY m.rid ORDER BY coalesce(s.gameday = m.local_day, false) DESC,
                            s.season, s.week, s.game_id) AS rk
  FROM mapped m JOIN sched s ON m.league_id = s.league_id AND m.home_code = s.home_team AND m.away_code = s.away_team),
matched AS (
  SELECT m.*, c.game_id FROM mapped m LEFT JOIN cand c ON m.rid = c.rid AND c.rk = 1), booked AS (SELECT *, CASE WHEN bookmakers IS NULL OR len(bookmakers) = 0 THEN NULL ELSE coalesce(
         list_filter(bookmakers, lambda b: lower(b.key) = 'draftkings')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'fanduel')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'betmgm')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'caesars')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'pointsbetus')[1],
         bookmakers[1]) END AS book FROM matched WHERE game_id IS NOT NULL),
mk AS (SELECT *, list_filter(book.markets, lambda m: m.key = 'h2h')[1] AS h2h,
              list_filter(book.markets, lambda m: m.key = 'spreads')[1] AS spreads,
              list_filter(book.markets, lambda m: m.key = 'totals')[1] AS totals
       FROM booked WHERE book IS NOT NULL),
wide AS (
  SELECT rid, game_id, fetched_at, local_day, home_code, away_code, book.key AS bookmaker,
         list_filter(spreads.outcomes, lambda o: o.name = home_team)[1].point AS spread_line,
         list_filter(totals.outcomes, lambda o: o.name = 'Over')[1].point AS total_line,
         list_filter(h2h.outcomes, lambda o: o.name = home_team)[1].price AS home_moneyline,
         list_filter(h2h.outcomes, lambda o: o.name = away_team)[1].price AS away_moneyline,
         list_filter(spreads.outcomes, lambda o: o.name = home_team)[1].price AS home_spread_odds,
         list_filter(spreads.outcomes, lambda o: o.name = away_team)[1].price AS away_spread_odds,
         list_filter(totals.outcomes, lambda o: o.name = 'Over')[1].price AS over_odds,
         list_filter(totals.outcomes, lambda o: o.name = 'Under')[1].price AS under_odds
  FROM mk),
flat AS (
  SELECT w.game_id, s.league_id, s.season, s.week, w.local_day AS gameday, w.home_code AS home_team,
         w.away_code AS away_team, w.spread_line, w.total_line, w.home_moneyline, w.away_moneyline,
         w.home_spread_odds, w.away_spread_odds, w.over_odds, w.under_odds, 'odds_api' AS source, w.bookmaker
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, rid DESC) AS rn FROM wide) w
  JOIN sched s ON w.game_id = s.game_id WHERE w.rn = 1),
g AS (SELECT s.league_id, s.season, s.week, count(*) AS total, count(f.game_id) AS matched
      FROM sched s LEFT JOIN flat f ON s.game_id = f.game_id WHERE s.game_type = 'REG' GROUP BY ALL)
SELECT league_id, season, week, total, matched, total - matched AS unmatched,
       CASE WHEN total = 0 THEN 1.0 ELSE round_even(matched / total, 4) END AS rate,
       CASE WHEN total = 0 THEN 1.0 ELSE round_even(matched / total, 4) END >= 0.9 AS passed
FROM g

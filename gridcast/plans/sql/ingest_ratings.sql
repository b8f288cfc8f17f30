-- Weekly power ratings with clean team codes, current franchise codes and parsed numbers.
WITH r AS (
  SELECT league_id, upper(trim(team)) AS t, season, week,
         CASE WHEN regexp_full_match(trim(nfelo), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(nfelo) AS DOUBLE) END AS nfelo,
         CASE WHEN regexp_full_match(trim(nfelo_base), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(nfelo_base) AS DOUBLE) END AS nfelo_base,
         CASE WHEN regexp_full_match(trim(qb_adj), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(qb_adj) AS DOUBLE) END AS qb_adj,
         CASE WHEN regexp_full_match(trim(pts_vs_avg), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(pts_vs_avg) AS DOUBLE) END AS pts_vs_avg
  FROM rating_weeks)
SELECT league_id, CASE t WHEN 'OAK' THEN 'LV' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' ELSE t END AS team,
       season, week, nfelo, nfelo_base, qb_adj, pts_vs_avg
FROM r WHERE nfelo IS NOT NULL

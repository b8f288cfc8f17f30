-- The likelier side of each logged market with its probability.
SELECT prediction_id,
       CASE WHEN home_cover_pct IS NULL OR away_cover_pct IS NULL THEN NULL
            WHEN home_cover_pct >= away_cover_pct THEN 'home' ELSE 'away' END AS spread_side,
       CASE WHEN home_cover_pct IS NULL OR away_cover_pct IS NULL THEN NULL
            WHEN home_cover_pct >= away_cover_pct THEN home_abbr ELSE away_abbr END AS spread_pick,
       CASE WHEN home_cover_pct IS NULL OR away_cover_pct IS NULL THEN NULL
            ELSE greatest(home_cover_pct, away_cover_pct) END AS spread_confidence,
       CASE WHEN over_pct IS NULL OR under_pct IS NULL THEN NULL
            WHEN over_pct >= under_pct THEN 'OVER' ELSE 'UNDER' END AS total_pick,
       CASE WHEN over_pct IS NULL OR under_pct IS NULL THEN NULL ELSE greatest(over_pct, under_pct) END AS total_confidence
FROM pick_log

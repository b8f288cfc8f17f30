-- One row per player: the latest roster record, labelled with the team when the name is shared.
WITH latest AS (
  SELECT gsis_id AS player_id, full_name, team, position, season, week FROM (
    SELECT *, row_number() OVER (PARTITION BY gsis_id ORDER BY season DESC, week DESC, ingested_at DESC) AS rn
    FROM rosters WHERE gsis_id IS NOT NULL) WHERE rn = 1),
shared AS (SELECT full_name FROM latest WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) > 1)
SELECT l.*, s.full_name IS NOT NULL AS name_collision,
       CASE WHEN s.full_name IS NOT NULL THEN l.full_name || ' (' || l.team || ')' ELSE l.full_name END AS player_label
FROM latest l LEFT JOIN shared s ON l.full_name = s.full_name

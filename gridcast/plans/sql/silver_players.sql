-- Clean roster players: valid ids and seasons, one row per player, season and week, tidy names.
SELECT player_id, season, week, team, position, jersey_number,
       array_to_string(list_transform(string_split(regexp_replace(trim(full_name), '\s+', ' ', 'g'), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS full_name_normalized,
       coalesce(status = 'ACT', false) AS is_active
FROM (SELECT *, gsis_id AS player_id,
             row_number() OVER (PARTITION BY gsis_id, season, week ORDER BY ingested_at DESC, team DESC) AS rn
      FROM rosters WHERE gsis_id IS NOT NULL AND season BETWEEN 1999 AND 2030)
WHERE rn = 1

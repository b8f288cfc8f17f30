-- Feed kickoff times as the New York date and minute text.
SELECT id, fetched_at, CAST(timezone('America/New_York', try_cast(commence_time AS TIMESTAMPTZ)) AS DATE) AS local_date,
       strftime(timezone('America/New_York', try_cast(commence_time AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M') AS kickoff_et
FROM odds_feed

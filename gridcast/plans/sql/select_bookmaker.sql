-- The bookmaker chosen per feed row by the fixed priority list, else the first listed.
SELECT id, fetched_at, (CASE WHEN bookmakers IS NULL OR len(bookmakers) = 0 THEN NULL ELSE coalesce(
         list_filter(bookmakers, lambda b: lower(b.key) = 'draftkings')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'fanduel')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'betmgm')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'caesars')[1],
         list_filter(bookmakers, lambda b: lower(b.key) = 'pointsbetus')[1],
         bookmakers[1]) END).key AS bookmaker FROM odds_feed

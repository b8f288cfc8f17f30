"""Betting lines: closing odds from the schedule and the nested bookmaker feed.

Closing odds come one row per game from the schedule. The feed is nested
(event > bookmakers > markets > outcomes); it is flattened with higher-order array functions inside
each row (`filter`, `get`), so choosing a book and reading its markets needs no explode or shuffle.
Matching events to scheduled games is a join on league and team pair with a best-match aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.config import BOOKMAKER_PRIORITY, COUNTED_GAME_TYPES
from gridcast.functions.columns import round_to, wall_clock
from gridcast.functions.dedupe import FILE_PATH, ROW_INDEX, latest_per_key

# The four columns a game needs for "full" odds, and all eight odds columns of the schedule.
FULL_ODDS = ("spread_line", "total_line", "away_moneyline", "home_moneyline")
ODDS_COLUMNS = FULL_ODDS + ("away_spread_odds", "home_spread_odds", "under_odds", "over_odds")

ODDS_TABLE_COLUMNS = (
    "game_id", "league_id", "season", "week", "game_type", "gameday", "home_team", "away_team",
    "spread_line", "total_line", "away_moneyline", "home_moneyline", "away_spread_odds",
    "home_spread_odds", "under_odds", "over_odds", "source", "bookmaker",
)


def _has_full_odds() -> Column:
    cond = F.lit(True)
    for c in FULL_ODDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def closing_odds(schedule: DataFrame) -> DataFrame:
    """One row per counted game with full closing odds; source and bookmaker are `nflverse`.

    `kickoff_et` is the schedule's day and kickoff clock (New York time) when both are known;
    `ingested_at` (and the file position, when present) is carried so that later merges can keep
    the newest row.
    """
    counted = schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES)))
    kickoff = (
        F.concat_ws(" ", F.col("gameday"), F.col("gametime"))
        if "gametime" in schedule.columns
        else F.lit(None).cast("string")
    )
    extra = [c for c in ("ingested_at", FILE_PATH, ROW_INDEX) if c in schedule.columns]
    return counted.where(_has_full_odds()).select(
        *[c for c in ODDS_TABLE_COLUMNS if c not in ("source", "bookmaker")],
        F.lit("nflverse").alias("source"),
        F.lit("nflverse").alias("bookmaker"),
        kickoff.alias("kickoff_et"),
        *extra,
    )


def odds_lines(odds: DataFrame) -> DataFrame:
    """Long form: up to six `(market, side, line, price)` rows per game; rows without a price dropped.

    The away spread line is the negated `spread_line`; moneylines have no line.
    """
    def row(market: str, side: str, line, price: str) -> Column:
        return F.struct(
            F.lit(market).alias("market"), F.lit(side).alias("side"),
            line.cast("double").alias("line"), F.col(price).alias("price"),
        )

    rows = F.array(
        row("spread", "home", F.col("spread_line"), "home_spread_odds"),
        row("spread", "away", -F.col("spread_line"), "away_spread_odds"),
        row("total", "over", F.col("total_line"), "over_odds"),
        row("total", "under", F.col("total_line"), "under_odds"),
        row("moneyline", "home", F.lit(None), "home_moneyline"),
        row("moneyline", "away", F.lit(None), "away_moneyline"),
    )
    return (
        odds.select("game_id", "season", "week", "game_type", "source", "bookmaker", F.inline(rows))
        .where(F.col("price").isNotNull())
        .select("game_id", "season", "week", "game_type", "market", "side", "line", "price", "source", "bookmaker")
    )


def odds_gaps(schedule: DataFrame) -> DataFrame:
    """Counted games without full odds; reason `no_odds` (all eight columns NULL) or `partial_odds`."""
    counted = schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES)))
    base = ["game_id", "season", "week", "game_type", "gameday", "home_team", "away_team"]
    if not all(c in schedule.columns for c in FULL_ODDS):
        return counted.select(*base, F.lit("no_odds_columns").alias("gap_reason"))
    present = [c for c in ODDS_COLUMNS if c in schedule.columns]
    all_null = F.lit(True)
    for c in present:
        all_null = all_null & F.col(c).isNull()
    return counted.where(~_has_full_odds()).select(
        *base, F.when(all_null, "no_odds").otherwise("partial_odds").alias("gap_reason")
    )


def odds_match_rate(schedule: DataFrame, odds: DataFrame) -> DataFrame:
    """Share of distinct counted games with full odds, per league overall (season NULL) and per season."""
    games = (
        schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES)))
        .select("league_id", "season", "game_id")
        .distinct()
    )
    matched_ids = odds.where(_has_full_odds()).select("game_id").distinct().withColumn("_m", F.lit(1))
    flagged = games.join(matched_ids, "game_id", "left")
    agg = (
        flagged.rollup("league_id", "season")
        .agg(
            F.countDistinct("game_id").alias("games"),
            F.countDistinct(F.when(F.col("_m") == 1, F.col("game_id"))).alias("matched"),
            F.grouping("league_id").alias("_gl"),
        )
        .where(F.col("_gl") == 0)
    )
    return agg.select(
        "league_id",
        "season",
        "games",
        "matched",
        F.coalesce(F.try_divide(F.col("matched"), F.col("games")), F.lit(0.0)).alias("rate"),
    )


# ---------------------------------------------------------------------------------------------
# The bookmaker feed.


def team_name_map(teams_clean: DataFrame) -> DataFrame:
    """Full team name -> code, from the latest season of each league's cleaned team table."""
    latest = teams_clean.groupBy("league_id").agg(F.max("season").alias("season"))
    named = teams_clean.join(latest, ["league_id", "season"], "left_semi").where(F.col("full").isNotNull())
    return named.groupBy("league_id", F.col("full").alias("name")).agg(F.min("team").alias("code"))


def map_team_names(feed: DataFrame, name_map: DataFrame) -> DataFrame:
    """Distinct feed names per league with their code (exact match) and an `unknown` flag."""
    names = (
        feed.select("league_id", F.explode(F.array("home_team", "away_team")).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.join(name_map, ["league_id", "name"], "left").select(
        "league_id", "name", "code", F.col("code").isNull().alias("unknown")
    )


def parse_instant(value) -> Column:
    """ISO 8601 text with `Z` or an offset to a timestamp; anything unparsable gives NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast("timestamp")


def kickoff_local_time(feed: DataFrame) -> DataFrame:
    """Feed kickoff as the New York calendar date and `yyyy-MM-dd HH:mm` text (DST honoured)."""
    local = wall_clock(parse_instant("commence_time"), "America/New_York")
    return feed.select(
        "id",
        "fetched_at",
        F.to_date(local).alias("local_date"),
        F.date_format(local, "yyyy-MM-dd HH:mm").alias("kickoff_et"),
    )


def chosen_bookmaker(preferred: str = "draftkings") -> Column:
    """The bookmaker struct chosen by priority: preferred, then the fixed list, else the first book.

    Each candidate is looked up with `filter` on the row's own array, so no explode is needed.
    """
    books = F.col("bookmakers")

    def keyed(k: str) -> Column:
        return F.get(F.filter(books, lambda b: F.lower(b["key"]) == F.lit(k)), 0)

    picks = [keyed(k) for k in (preferred.lower(), *BOOKMAKER_PRIORITY)]
    return F.coalesce(*picks, F.get(books, 0))


def select_bookmaker(feed: DataFrame, preferred: str = "draftkings") -> DataFrame:
    """One row per feed row with the chosen bookmaker key as stored (NULL without books)."""
    return feed.select("id", "fetched_at", chosen_bookmaker(preferred)["key"].alias("bookmaker"))


def _feed_rows(feed: DataFrame, name_map: DataFrame) -> DataFrame:
    """Feed rows with both team codes, local kickoff date and the row's file position."""
    home = name_map.select("league_id", F.col("name").alias("home_team"), F.col("code").alias("home_code"))
    away = name_map.select("league_id", F.col("name").alias("away_team"), F.col("code").alias("away_code"))
    local = wall_clock(parse_instant("commence_time"), "America/New_York")
    return (
        feed.join(home, ["league_id", "home_team"], "left")
        .join(away, ["league_id", "away_team"], "left")
        .withColumns(
            {
                "local_gameday": F.date_format(local, "yyyy-MM-dd"),
                "kickoff_et": F.date_format(local, "yyyy-MM-dd HH:mm"),
            }
        )
    )


def match_feed_games(feed: DataFrame, schedule: DataFrame, name_map: DataFrame) -> DataFrame:
    """Feed rows with both names mapped, matched to a scheduled `game_id`.

    Candidates share league and `(away, home)` codes; the game on the event's New York date wins,
    else the first by `(season, week, game_id)`; no candidate gives NULL. Repeats are kept.
    """
    rows = _feed_rows(feed, name_map).where(F.col("home_code").isNotNull() & F.col("away_code").isNotNull())
    games = schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES))).select(
        "league_id",
        F.col("away_team").alias("away_code"),
        F.col("home_team").alias("home_code"),
        F.col("game_id").alias("cand_id"),
        F.col("season").alias("cand_season"),
        F.col("week").alias("cand_week"),
        F.col("gameday").alias("cand_day"),
    )
    keyed = rows.withColumn("_event_row", F.struct(F.col(FILE_PATH), F.col(ROW_INDEX)))
    cands = keyed.select("_event_row", "league_id", "away_code", "home_code", "local_gameday").join(
        games, ["league_id", "away_code", "home_code"]
    )
    rank = F.struct(
        # A candidate whose date is unknown (or an event without a date) ranks as a non-match.
        F.coalesce((F.col("cand_day") != F.col("local_gameday")).cast("int"), F.lit(1)).alias("r0"),
        F.col("cand_season"),
        F.col("cand_week"),
        F.col("cand_id"),
    )
    best = cands.groupBy("_event_row").agg(F.min_by("cand_id", rank).alias("game_id"))
    return keyed.join(best, "_event_row", "left").select(
        "id",
        "fetched_at",
        "league_id",
        F.col("away_code").alias("away_team"),
        F.col("home_code").alias("home_team"),
        "game_id",
        F.col("local_gameday").alias("gameday"),
        F.col("away_team").alias("away_name"),
        F.col("home_team").alias("home_name"),
        "kickoff_et",
        "bookmakers",
        FILE_PATH,
        ROW_INDEX,
    )


def _market(book: Column, key: str) -> Column:
    return F.get(F.filter(book["markets"], lambda m: m["key"] == F.lit(key)), 0)


def _outcome(market: Column, name: Column) -> Column:
    return F.get(F.filter(market["outcomes"], lambda o: o["name"] == name), 0)


def _wide_row(book: Column) -> dict[str, Column]:
    h2h, spreads, totals = _market(book, "h2h"), _market(book, "spreads"), _market(book, "totals")
    home, away = F.col("home_name"), F.col("away_name")
    return {
        "spread_line": _outcome(spreads, home)["point"],
        "total_line": _outcome(totals, F.lit("Over"))["point"],
        "home_moneyline": _outcome(h2h, home)["price"],
        "away_moneyline": _outcome(h2h, away)["price"],
        "home_spread_odds": _outcome(spreads, home)["price"],
        "away_spread_odds": _outcome(spreads, away)["price"],
        "over_odds": _outcome(totals, F.lit("Over"))["price"],
        "under_odds": _outcome(totals, F.lit("Under"))["price"],
        "bookmaker": book["key"],
    }


FEED_ODDS_COLUMNS = (
    "game_id", "league_id", "season", "week", "gameday", "home_team", "away_team", "spread_line",
    "total_line", "home_moneyline", "away_moneyline", "home_spread_odds", "away_spread_odds",
    "over_odds", "under_odds", "source", "bookmaker",
)


def flatten_feed_odds(
    matched: DataFrame, schedule: DataFrame, preferred: str = "draftkings", all_books: bool = False,
    order=("fetched_at", FILE_PATH, ROW_INDEX), carry=(),
) -> DataFrame:
    """Wide odds rows from matched feed events: one per game (the chosen book), latest event wins.

    With `all_books`, one row per game and bookmaker instead. `spread_line` is the home outcome's
    point as the feed gives it (the home handicap), `total_line` the Over point; a missing market
    gives NULLs; unmatched or bookless events are dropped; `source` is `odds_api`. `order` decides
    the latest event (fetch time, then file position by default); `carry` names extra columns kept.
    """
    m = matched.where(F.col("game_id").isNotNull())
    if all_books:
        m = m.select("*", F.explode("bookmakers").alias("_book"))
        book = F.col("_book")
    else:
        book = chosen_bookmaker(preferred)
        m = m.withColumn("_book", book).where(F.col("_book").isNotNull())
        book = F.col("_book")
    wide = m.withColumns(_wide_row(book)).withColumn("source", F.lit("odds_api"))
    keys = ["game_id", "bookmaker"] if all_books else ["game_id"]
    wide = wide.withColumn("_book_key", F.lower(F.col("bookmaker"))) if all_books else wide
    if all_books:
        keys = ["game_id", "_book_key"]
    cols = [c for c in FEED_ODDS_COLUMNS if c not in ("season", "week", "league_id")] + ["kickoff_et", "fetched_at"]
    cols += [c for c in carry if c not in cols]
    latest = latest_per_key(wide, keys, list(order), keep=cols)
    sched = schedule.select("game_id", "league_id", "season", "week")
    return latest.join(sched, "game_id", "inner").select(*FEED_ODDS_COLUMNS, "kickoff_et", "fetched_at", *carry)


def feed_weeks(matched: DataFrame, schedule: DataFrame) -> DataFrame:
    """`(league_id, season, week)` covered by matched feed events."""
    ids = matched.where(F.col("game_id").isNotNull()).select("game_id").distinct()
    return schedule.join(ids, "game_id", "left_semi").select("league_id", "season", "week").distinct()


GAP_COLUMNS = ("game_id", "season", "week", "game_type", "gameday", "home_team", "away_team", "gap_reason")


def feed_gaps(schedule: DataFrame, feed_odds: DataFrame, weeks: DataFrame) -> DataFrame:
    """Scheduled REG games of the covered weeks without a feed odds row: `no_odds_api_match`."""
    reg = schedule.where(F.col("game_type") == "REG").join(weeks, ["league_id", "season", "week"], "left_semi")
    return reg.join(feed_odds.select("game_id"), "game_id", "left_anti").select(
        *GAP_COLUMNS[:-1], F.lit("no_odds_api_match").alias("gap_reason")
    )


def unmapped_team_gaps(feed: DataFrame, name_map: DataFrame) -> DataFrame:
    """One row per feed id naming a team without a code, with the raw names of its latest row."""
    rows = _feed_rows(feed, name_map).where(F.col("home_code").isNull() | F.col("away_code").isNull())
    latest = latest_per_key(rows, ["id"], ["fetched_at", FILE_PATH, ROW_INDEX], keep=["home_team", "away_team"])
    return latest.select(
        F.col("id").alias("game_id"),
        F.lit(None).cast("bigint").alias("season"),
        F.lit(None).cast("bigint").alias("week"),
        F.lit(None).cast("string").alias("game_type"),
        F.lit(None).cast("string").alias("gameday"),
        "home_team",
        "away_team",
        F.lit("unmapped_team_name").alias("gap_reason"),
    )


def coverage_gate(schedule: DataFrame, feed_odds: DataFrame, minimum: float = 0.9) -> DataFrame:
    """Per scheduled REG week: total, matched, unmatched, rate (4 dp, 1.0 when empty) and `passed`."""
    reg = schedule.where(F.col("game_type") == "REG").select("league_id", "season", "week", "game_id").distinct()
    hit = feed_odds.select("game_id").distinct().withColumn("_hit", F.lit(True))
    agg = (
        reg.join(hit, "game_id", "left")
        .groupBy("league_id", "season", "week")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_hit")).alias("matched"))
    )
    rate = F.coalesce(round_to(F.try_divide(F.col("matched"), F.col("total")), 4), F.lit(1.0))
    return agg.select(
        "league_id", "season", "week", "total", "matched",
        (F.col("total") - F.col("matched")).alias("unmatched"),
        rate.alias("rate"),
        (rate >= F.lit(minimum)).alias("passed"),
    )


def prepare_lines(lines: DataFrame, preferred: str = "draftkings") -> DataFrame:
    """Lines the models use: the preferred book's rows in leagues that have any, else the latest per game.

    `lines` holds one row per game and bookmaker. Of several books at the latest time, the first by
    priority counts. `away_spread = spread_line`, `home_spread = -spread_line`; `*_abbr` copy the team codes.
    """
    book = F.lower("bookmaker")
    with_preferred = lines.where(book == preferred.lower()).select("league_id").distinct()
    # Higher is better; books that are not listed come last.
    rank = F.coalesce(-F.try_element_at(F.create_map(*[F.lit(x) for i, b in enumerate(BOOKMAKER_PRIORITY) for x in (b, i)]), book), F.lit(-len(BOOKMAKER_PRIORITY)))
    other = lines.join(with_preferred, "league_id", "left_anti")
    other = latest_per_key(other, ["game_id"], [F.col("fetched_at"), rank, book], keep=[c for c in lines.columns if c != "game_id"])
    chosen = lines.where(book == preferred.lower()).unionByName(other.select(*lines.columns))
    return chosen.select(
        "game_id", "league_id", "season", "week", "bookmaker",
        F.col("home_team").alias("home_abbr"),
        F.col("away_team").alias("away_abbr"),
        F.col("spread_line").alias("away_spread"),
        (-F.col("spread_line")).alias("home_spread"),
        "total_line",
    )


def mapping_audit(feed: DataFrame, name_map: DataFrame, schedule: DataFrame, matched: DataFrame) -> DataFrame:
    """Per league: mapped and unmapped feed names, codes missing on either side, unscheduled events."""
    names = map_team_names(feed, name_map)
    name_counts = names.groupBy("league_id").agg(
        F.count_if(~F.col("unknown")).alias("mapped_names"), F.count_if(F.col("unknown")).alias("unmapped_names")
    )
    sched_codes = (
        schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES)))
        .select("league_id", F.explode(F.array("home_team", "away_team")).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    map_codes = name_map.select("league_id", "code").distinct()
    only_map = map_codes.join(sched_codes, ["league_id", "code"], "left_anti").groupBy("league_id").agg(
        F.count(F.lit(1)).alias("codes_only_in_map")
    )
    only_teams = sched_codes.join(map_codes, ["league_id", "code"], "left_anti").groupBy("league_id").agg(
        F.count(F.lit(1)).alias("codes_only_in_teams")
    )
    unscheduled = (
        matched.where(F.col("game_id").isNull())
        .groupBy("league_id")
        .agg(F.countDistinct("id").alias("mapped_unscheduled_events"))
    )
    leagues = feed.select("league_id").union(schedule.select("league_id")).distinct()
    out = leagues
    for part in (name_counts, only_map, only_teams, unscheduled):
        out = out.join(part, "league_id", "left")
    return out.select(
        "league_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("mapped_names", "unmapped_names", "codes_only_in_map", "codes_only_in_teams",
                      "mapped_unscheduled_events")
        ],
    )


def gap_summary(*gap_tables: DataFrame) -> DataFrame:
    """Gap counts by reason over any number of gap tables."""
    union = gap_tables[0].select("game_id", "gap_reason")
    for g in gap_tables[1:]:
        union = union.unionByName(g.select("game_id", "gap_reason"))
    return union.groupBy("gap_reason").agg(F.count(F.lit(1)).alias("gaps"))


def line_movement(matched: DataFrame) -> DataFrame:
    """Per game and bookmaker, the first and the last quoted home line and total, and how far each moved.

    `matched` holds feed rows with their `game_id`. Each line counts its own snapshots, so one that is quoted
    later than the other opens later; of several values at one time the lowest opens and the highest
    is last. Books that never quote a line have no row.
    """
    book = F.col("book")

    def points(market: str, outcome: Column) -> Column:
        outcomes = F.flatten(F.transform(F.filter(book["markets"], lambda m: m["key"] == market), lambda m: m["outcomes"]))
        return F.transform(F.filter(outcomes, lambda o: o["name"] == outcome), lambda o: o["point"])

    quotes = matched.where("game_id is not null").select("game_id", "fetched_at", "home_name", F.explode("bookmakers").alias("book"))
    quotes = quotes.select(
        "game_id", F.lower(book["key"]).alias("bookmaker"), "fetched_at",
        points("spreads", F.col("home_name")).alias("home_line"), points("totals", F.lit("Over")).alias("total_line"),
    ).where("bookmaker is not null and (array_min(home_line) is not null or array_min(total_line) is not null)")

    def at(pick, end, line: str) -> Column:
        value = end(line)
        return pick(F.when(value.isNotNull(), F.struct("fetched_at", value.alias("value"))))["value"]

    lines = ("home_line", "total_line")
    ends = [at(F.min, F.array_min, c).alias(f"open_{c}") for c in lines] + [at(F.max, F.array_max, c).alias(f"last_{c}") for c in lines]
    moved = quotes.groupBy("game_id", "bookmaker").agg(F.countDistinct("fetched_at").alias("snapshots"), *ends)
    return moved.select(
        "game_id", "bookmaker", "snapshots",
        *[x for c in lines for x in (f"open_{c}", f"last_{c}", (F.col(f"last_{c}") - F.col(f"open_{c}")).alias(f"{c}_move"))],
    )

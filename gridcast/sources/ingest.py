"""Ingest transforms: landing rows to typed, deduplicated tables.

Each function takes DataFrames read by `gridcast.sources.landing.read_landing` (declared schema plus
the hidden file-order columns) and returns a DataFrame; writing is left to `gridcast.sources.sinks`.
"Latest copy wins" is always decided by explicit order columns: the source `ingested_at`, then the
file path and row position the row came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import COUNTED_GAME_TYPES
from gridcast.functions.columns import clean_code, current_code, parse_number
from gridcast.functions.dedupe import FILE_PATH, ROW_INDEX, drop_older_copies, latest_per_key

FILE_ORDER = (FILE_PATH, ROW_INDEX)


def _stamp(df: DataFrame, ingested_at) -> Column:
    """The run's ingest time: a literal timestamp, or the current time when none is given."""
    return F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")


def drop_file_order(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in FILE_ORDER if c in df.columns])


def stamp_lineage(df: DataFrame, ingested_at=None) -> DataFrame:
    """Set `ingested_at` to the run's time and `_source_file` to the file each row came from."""
    source = F.col(FILE_PATH) if FILE_PATH in df.columns else F.col("_source_file")
    return df.withColumns({"ingested_at": _stamp(df, ingested_at), "_source_file": source})


DELIVERY = ("delivered_at", "_source_file", "delivered_row")


def dated(df: DataFrame) -> DataFrame:
    """Keep when and where each row was delivered, so that stored rows can be compared with later deliveries."""
    return df.withColumns({"delivered_at": F.col("ingested_at"), "delivered_row": F.col(ROW_INDEX)})


def latest_copy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Last delivered row per key: greatest source `ingested_at`, then later file position."""
    return latest_per_key(df, keys, ["ingested_at", FILE_PATH, ROW_INDEX])


def ingest_schedule(
    games: DataFrame,
    seasons: Sequence[int] | None = None,
    game_types: Sequence[str] | None = COUNTED_GAME_TYPES,
    ingested_at=None,
) -> DataFrame:
    """Schedule rows of the chosen seasons and game types, one row per `game_id`.

    An empty `game_types` keeps every type; `seasons=None` keeps every season. Values are not
    trimmed or recased here (the silver layer does that).
    """
    df = games
    if seasons is not None:
        df = df.where(F.col("season").isin(list(seasons)))
    if game_types:
        df = df.where(F.col("game_type").isin(list(game_types)))
    return drop_file_order(stamp_lineage(latest_copy(df, ["game_id"]), ingested_at))


def ingest_teams(teams: DataFrame, ingested_at=None) -> DataFrame:
    """One row per `(season, team)` as stored, stamped with lineage."""
    return drop_file_order(stamp_lineage(latest_copy(teams, ["season", "team"]), ingested_at))


def ingest_rosters(rosters: DataFrame, seasons: Sequence[int] | None = None, ingested_at=None) -> DataFrame:
    """Roster rows of the chosen seasons, one per `(season, gsis_id, week, team)`."""
    df = rosters if seasons is None else rosters.where(F.col("season").isin(list(seasons)))
    return drop_file_order(stamp_lineage(latest_copy(df, ["season", "gsis_id", "week", "team"]), ingested_at))


def load_plays(
    plays: DataFrame,
    schedule: DataFrame,
    seasons: Sequence[int] | None = None,
    regular_only: bool = False,
    ingested_at=None,
) -> DataFrame:
    """Play-by-play of the chosen seasons with `game_type` from the counted schedule.

    Preseason plays are dropped (and all but REG with `regular_only`); plays of games outside the
    counted schedule are dropped by the inner join; one row per `(game_id, play_id)` keeps the
    latest delivery. `schedule` is the output of `ingest_schedule` with counted types.
    """
    df = plays
    if seasons is not None:
        df = df.where(F.col("season").isin(list(seasons)))
    df = df.where(F.col("season_type") != "PRE")
    if regular_only:
        df = df.where(F.col("season_type") == "REG")
    types = schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES))).select("game_id", "game_type")
    deduped = drop_older_copies(df, ["game_id", "play_id"], ["ingested_at", FILE_PATH, ROW_INDEX])
    return drop_file_order(stamp_lineage(deduped.join(types, "game_id", "inner"), ingested_at))


def ingest_ratings(rating_weeks: DataFrame, keep_file_order: bool = False) -> DataFrame:
    """Weekly power ratings with clean current team codes and parsed numbers; unrated rows dropped.

    Repeats are kept. With `keep_file_order` the hidden file-order columns are carried so that
    "last in input order" can be decided later.
    """
    df = rating_weeks.select(
        "league_id",
        current_code(clean_code("team")).alias("team"),
        "season",
        "week",
        *[parse_number(c).alias(c) for c in ("nfelo", "nfelo_base", "qb_adj", "pts_vs_avg")],
        *[c for c in FILE_ORDER if c in rating_weeks.columns],
    ).where(F.col("nfelo").isNotNull())
    return df if keep_file_order else drop_file_order(df)


def season_from_game_id(game_id) -> Column:
    """The four leading digits of ids shaped `YYYY_...`, else NULL."""
    g = F.col(game_id) if isinstance(game_id, str) else game_id
    return F.when(g.rlike(r"^\d{4}_"), F.substring(g, 1, 4).cast("bigint"))


RATING_GAME_MEASURES = (
    "nfelo_home_line_close",
    "starting_nfelo_home",
    "starting_nfelo_away",
    "nfelo_home_probability_close",
)


def ingest_rating_games(rating_games: DataFrame, season: int | None = None) -> DataFrame:
    """Rating-based game lines with the season read from the id; one row per `game_id`, last wins.

    `season=None` keeps every season (rows whose id has no season are then kept too).
    """
    df = rating_games.select(
        "game_id",
        "league_id",
        season_from_game_id("game_id").alias("season"),
        *[parse_number(c).alias(c) for c in RATING_GAME_MEASURES],
        *[c for c in FILE_ORDER if c in rating_games.columns],
    )
    if season is not None:
        df = df.where(F.col("season") == F.lit(season))
    return drop_file_order(latest_per_key(df, ["game_id"], [FILE_PATH, ROW_INDEX]))

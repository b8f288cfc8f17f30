"""Calendar operators: which weeks are played, elapsed, loaded or next, and the plays known then.

Time is the discrete pair `(season, week)` within a league. Every operator works for all leagues
and seasons at once; a "target week" is a DataFrame of `(league_id, season, week)` rows, never a
number collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.config import COUNTED_GAME_TYPES, SEASON_RANGE
from gridcast.functions.columns import wall_clock

WEEK_KEY = ["league_id", "season", "week"]


def filter_game_types(schedule: DataFrame, game_types: Sequence[str] = COUNTED_GAME_TYPES) -> DataFrame:
    """Keep the given game types; a schedule without `game_type` passes through."""
    if "game_type" not in schedule.columns or not game_types:
        return schedule
    return schedule.where(F.col("game_type").isin(list(game_types)))


def _scored(df: DataFrame):
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def _unplayed(df: DataFrame):
    return F.col("home_score").isNull() & F.col("away_score").isNull()


def next_week(schedule: DataFrame) -> DataFrame:
    """Per `(league_id, season)`: the lowest week with a game whose scores are both NULL."""
    return (
        filter_game_types(schedule)
        .where(_unplayed(schedule))
        .groupBy("league_id", "season")
        .agg(F.min("week").alias("next_week"))
    )


def latest_completed_week(schedule: DataFrame) -> DataFrame:
    """Per `(league_id, season)`: the highest fully scored week, with the league's latest scored season."""
    counted = filter_game_types(schedule)
    weeks = counted.groupBy("league_id", "season", "week").agg(F.bool_and(_scored(counted)).alias("complete"))
    per_season = (
        weeks.where("complete").groupBy("league_id", "season").agg(F.max("week").alias("latest_completed_week"))
    )
    latest_season = (
        counted.where(_scored(counted)).groupBy("league_id").agg(F.max("season").alias("latest_season_with_result"))
    )
    return per_season.join(latest_season, "league_id", "left")


def current_season(schedule: DataFrame) -> DataFrame:
    """Per league: the greatest season within the sane range (1999-2030) of the counted schedule."""
    lo, hi = SEASON_RANGE
    return (
        filter_game_types(schedule)
        .where(F.col("season").between(lo, hi))
        .groupBy("league_id")
        .agg(F.max("season").alias("season"))
    )


def upcoming_weeks(schedule: DataFrame) -> DataFrame:
    """Per league: `(season, week)` of the next week of its current season (absent if none)."""
    nxt = next_week(schedule).withColumnRenamed("next_week", "week")
    return current_season(schedule).join(nxt, ["league_id", "season"], "inner").select(*WEEK_KEY)


def latest_graded_weeks(schedule: DataFrame) -> DataFrame:
    """Per league: the latest completed week of the latest season with a result."""
    lcw = latest_completed_week(schedule)
    return lcw.where(F.col("season") == F.col("latest_season_with_result")).select(
        "league_id", "season", F.col("latest_completed_week").alias("week")
    )


def elapsed_weeks(schedule: DataFrame, as_of, game_types: Sequence[str] = ("REG",)) -> DataFrame:
    """Weeks elapsed as of `as_of` (a timestamp read as a New York date).

    A season with any scored game counts its fully scored weeks; a season with none counts the
    weeks whose latest `gameday` is before the as-of date.
    """
    df = filter_game_types(schedule, game_types)
    as_of_date = F.to_date(wall_clock(F.lit(as_of).cast("timestamp"), "America/New_York"))
    weeks = df.groupBy(*WEEK_KEY).agg(
        F.bool_and(_scored(df)).alias("complete"),
        F.bool_or(_scored(df)).alias("any_scored"),
        F.max(F.try_to_date(F.col("gameday"), "yyyy-MM-dd")).alias("last_day"),
    )
    season_scored = F.bool_or("any_scored").over(Window.partitionBy("league_id", "season"))
    return (
        weeks.withColumn("season_scored", season_scored)
        .where(
            F.when(F.col("season_scored"), F.col("complete")).otherwise(
                F.coalesce(F.col("last_day") < as_of_date, F.lit(False))
            )
        )
        .select(*WEEK_KEY)
    )


def plays_for_elapsed_weeks(plays: DataFrame, schedule: DataFrame, as_of) -> DataFrame:
    """Plays whose `(league_id, season, week)` has elapsed as of `as_of`."""
    weeks = elapsed_weeks(schedule, as_of)
    return plays.join(weeks, WEEK_KEY, "left_semi")


def loaded_weeks(plays: DataFrame) -> DataFrame:
    """Weeks present in the plays (preseason excluded), with distinct games and play rows."""
    return (
        plays.where(F.col("season_type") != "PRE")
        .groupBy(*WEEK_KEY)
        .agg(F.countDistinct("game_id").alias("games"), F.count(F.lit(1)).alias("plays"))
    )


def weeks_with_odds(schedule: DataFrame, odds: DataFrame, start_week: int = 1, end_week: int = 18) -> DataFrame:
    """REG weeks in `[start_week, end_week]` present in both the schedule and the odds."""

    def reg_weeks(df: DataFrame) -> DataFrame:
        return df.where((F.col("game_type") == "REG") & F.col("week").between(start_week, end_week)).select(*WEEK_KEY)

    return reg_weeks(schedule).intersect(reg_weeks(odds))


def week_slate(
    odds: DataFrame,
    schedule: DataFrame,
    targets: DataFrame | None = None,
    include_completed: bool = False,
) -> DataFrame:
    """Games to predict: odds rows (one per game) of the target `(league_id, season, week)` rows.

    `targets` defaults to each league's upcoming week. Without `include_completed` only games whose
    schedule scores are both NULL remain. Rows without both teams are skipped.
    `away_spread = spread_line`, `home_spread = -spread_line`.
    """
    if targets is None:
        targets = upcoming_weeks(schedule)
    slate = odds.join(targets.select(*WEEK_KEY), WEEK_KEY, "left_semi").where(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )
    if not include_completed:
        unplayed = schedule.where(_unplayed(schedule)).select("game_id")
        slate = slate.join(unplayed, "game_id", "left_semi")
    return slate.withColumns({"away_spread": F.col("spread_line"), "home_spread": -F.col("spread_line")})


def combine_seasons(plays: DataFrame, prior_season: int, current_season: int) -> DataFrame:
    """Prior-season plus current-season plays; the current season wins for a game in both.

    All plays are kept (precedence is per game, not one play per game).
    """
    current = plays.where(F.col("season") == current_season)
    prior = plays.where(F.col("season") == prior_season)
    current_ids = current.select("game_id").distinct()
    return prior.join(current_ids, "game_id", "left_anti").unionByName(current)


def training_targets(schedule: DataFrame) -> DataFrame:
    """Scored REG games, the targets of the point-in-time windows."""
    return schedule.where((F.col("game_type") == "REG") & _scored(schedule))


def training_window(plays: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target game: plays of the prior season and of earlier weeks of its season.

    The targets, not the plays, are repeated: once for the prior season and once for their own. Each play
    then meets all its target games in one join, whose rows are the result and are not shuffled again.
    The target game itself is excluded.
    """
    prior = F.struct((F.col("season") - 1).alias("known_season"), F.lit(None).cast("bigint").alias("before_week"))
    current = F.struct(F.col("season").alias("known_season"), F.col("week").alias("before_week"))
    t = targets.where(F.col("week").isNotNull()).select(
        F.col("game_id").alias("target_game_id"), F.col("league_id").alias("target_league"), F.inline(F.array(prior, current))
    )
    known = (
        (F.col("league_id") == F.col("target_league"))
        & (F.col("season") == F.col("known_season"))
        & (F.col("before_week").isNull() | (F.col("week") < F.col("before_week")))
        & (F.col("game_id") != F.col("target_game_id"))
    )
    window = plays.select("league_id", "game_id", "play_id", "season", "week").join(t, known)
    return window.select("target_game_id", "game_id", "play_id", "season", "week", "league_id")


def combine_seasons_for(plays: DataFrame, pairs: DataFrame) -> DataFrame:
    """`combine_seasons` for many leagues at once: `pairs` holds `(league_id, prior_season, current_season)`."""
    p = plays.join(pairs, "league_id")
    current = p.where(F.col("season") == F.col("current_season"))
    prior = p.where(F.col("season") == F.col("prior_season"))
    current_ids = current.select("league_id", "game_id").distinct()
    return prior.join(current_ids, ["league_id", "game_id"], "left_anti").unionByName(current).drop(
        "prior_season", "current_season"
    )

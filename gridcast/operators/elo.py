"""Elo history: every team's rating before and after each game, continued from stored rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import COUNTED_GAME_TYPES, EloConfig
from gridcast.sources.sinks import TableStore

HISTORY_SCHEMA = (
    "league_id bigint, game_id string, season bigint, week bigint, gameday string, outcome double, is_home boolean, team string, "
    "opponent string, game_number bigint, elo_before double, elo_after double, win_chance double"
)
GAME = ["league_id", "game_id", "season", "week", "gameday", "home_team", "away_team", "outcome"]


def _position() -> Column:
    """Order of play within a league; games without a date come last."""
    return F.struct(F.col("gameday").isNull().alias("undated"), "gameday", "week", "game_id")


def scored_in_order(games: DataFrame) -> DataFrame:
    """Counted games with both scores; `outcome` is 1, 0.5 or 0 for the home side."""
    outcome = (F.signum(F.col("home_score") - F.col("away_score")) + 1) / 2
    counted = games.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES)) & outcome.isNotNull())
    return counted.withColumns({"gameday": F.col("gameday").cast("string"), "outcome": outcome}).select(*GAME)


def continue_history(history: DataFrame, games: DataFrame, cfg: EloConfig = EloConfig()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What stays of a stored history, what goes, and the rows to add, so that it fits `games` as they are now.

    Per league, everything before the first new, corrected or withdrawn game stays. Later games are replayed
    from the ratings that stood then, so a delivery of new games replays only these.
    """
    now = scored_in_order(games)
    known = history.where("is_home").withColumnsRenamed({"team": "home_team", "opponent": "away_team"}).select(*GAME)
    changed = now.exceptAll(known).unionByName(known.exceptAll(now))
    since = changed.groupBy("league_id").agg(F.min(_position()).alias("since"))
    before = F.col("since").isNull() | (_position() < F.col("since"))
    marked = history.join(since, "league_id", "left").withColumn("_kept", before)
    kept, dropped = marked.where("_kept").select(history.columns), marked.where("not _kept").select(history.columns)

    # Ratings to start from come first in each league, then the games in order of play.
    last = F.max_by(F.struct("elo_after", "game_number"), F.col("game_number"))
    ratings = kept.join(since, "league_id", "left_semi").groupBy("league_id", F.col("team").alias("home_team")).agg(last.alias("rating"))
    pending = now.join(since, "league_id").where(_position() >= F.col("since")).drop("since").withColumn("rating", F.lit(None).cast("struct<elo_after:double,game_number:bigint>"))
    rows = ratings.unionByName(pending, allowMissingColumns=True).select(*GAME, "rating.*")
    rows = rows.repartition("league_id").sortWithinPartitions("league_id", F.desc(F.col("elo_after").isNotNull()), F.asc_nulls_last("gameday"), "week", "game_id")

    def replay(frames):
        league, table = None, {}
        for frame in frames:
            out = []
            for g in frame.itertuples(index=False):
                if g.league_id != league:
                    league, table = g.league_id, {}
                if pd.notna(g.elo_after):
                    table[g.home_team] = (g.elo_after, int(g.game_number))
                    continue
                (host, host_games), (guest, guest_games) = (table.get(t, (float(cfg.initial_rating), 0)) for t in (g.home_team, g.away_team))
                chance = 1 / (1 + 10 ** ((guest - host - cfg.home_advantage) / 400))
                gain = cfg.k_factor * (g.outcome - chance)
                table[g.home_team], table[g.away_team] = (host + gain, host_games + 1), (guest - gain, guest_games + 1)
                game = (g.league_id, g.game_id, int(g.season), int(g.week), g.gameday, g.outcome)
                out.append((*game, True, g.home_team, g.away_team, host_games + 1, host, host + gain, chance))
                out.append((*game, False, g.away_team, g.home_team, guest_games + 1, guest, guest - gain, 1 - chance))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in HISTORY_SCHEMA.split(", ")])

    return kept, dropped, rows.mapInPandas(replay, HISTORY_SCHEMA)


def update_elo_history(store: TableStore, games: DataFrame, cfg: EloConfig = EloConfig()) -> DataFrame:
    """Bring the stored table `elo_history` up to date with cleaned `games`, and `elo_current` with it; return the history.

    New games at the end are appended. Only a late or corrected game replaces stored rows.
    """
    history = store.ensure("elo_history", HISTORY_SCHEMA)
    kept, dropped, added = continue_history(history, games, cfg)
    if dropped.isEmpty():
        store.append("elo_history", added)
    else:
        store.overwrite("elo_history", kept.unionByName(added))
    history = store.read("elo_history")
    latest = F.max_by(F.struct(F.col("elo_after").alias("elo"), F.col("game_number").alias("games")), "game_number").alias("r")
    store.overwrite("elo_current", history.groupBy("league_id", "team").agg(latest).select("league_id", "team", "r.*"))
    return history

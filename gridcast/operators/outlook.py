"""Season outlook: the games still to come played out many times from the teams' Elo ratings."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import EloConfig
from gridcast.functions.columns import clean_code
from gridcast.functions.dedupe import latest_per_key

DIVISION = ["league_id", "season", "conference", "division"]
TITLE_SCHEMA = "league_id bigint, season bigint, conference string, division string, team string, title_pct double"


def running_season_games(games: DataFrame) -> DataFrame:
    """Regular-season games of each league's latest season that has both scored and unplayed ones."""
    regular = games.where("game_type = 'REG'").withColumns({c: clean_code(c) for c in ("home_team", "away_team")})
    regular = regular.withColumns({
        "played": F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
        "to_come": F.col("home_score").isNull() & F.col("away_score").isNull(),
    })
    running = regular.groupBy("league_id", "season").agg(F.bool_or("played").alias("p"), F.bool_or("to_come").alias("t")).where("p and t")
    return regular.join(running.groupBy("league_id").agg(F.max("season").alias("season")), ["league_id", "season"], "left_semi")


def simulate_titles(games: pd.DataFrame, seasons: int = 20_000) -> pd.DataFrame:
    """Each team's chance of the best record of one division, over `seasons` random ends of the season.

    `games` has a row for each game and side in the division. A game is drawn once for both sides, from
    numbers that depend on its id alone. Records are compared as exact fractions.
    """
    teams = sorted(games["team"].unique())
    place = {t: i for i, t in enumerate(teams)}
    total = games.groupby("team").size().reindex(teams).to_numpy()
    halves = np.zeros((len(teams), seasons), dtype=np.int64)  # half wins: a tie is one
    drawn: dict[str, np.ndarray] = {}
    for game in games.itertuples(index=False):
        if not game.to_come:
            halves[place[game.team]] += 0 if pd.isna(game.won) else int(2 * game.won)
            continue
        if game.game_id not in drawn:
            drawn[game.game_id] = np.random.default_rng(zlib.crc32(game.game_id.encode())).random(seasons) < game.home_chance
        halves[place[game.team]] += 2 * (drawn[game.game_id] == game.is_home)
    record = halves * (math.lcm(*map(int, total)) // total)[:, None]
    best = record == record.max(axis=0)
    share = (best / best.sum(axis=0)).mean(axis=1)
    return games[DIVISION].iloc[:1].merge(pd.DataFrame({"team": teams, "title_pct": share}), how="cross")


def season_outlook(games: DataFrame, teams: DataFrame, elo: DataFrame, cfg: EloConfig = EloConfig()) -> DataFrame:
    """One row per team of the running season: wins, games left, expected wins and title chance.

    `games` are cleaned games, `teams` the delivered team rows and `elo` the current ratings. A title goes to
    the division's highest wins per game; teams that are level share it. One division is played out in one
    task, which holds its games only. Teams without a conference or division have no title chance.
    """
    running = running_season_games(games)
    rating = elo.select("league_id", "team", "elo")
    for side in ("home", "away"):
        running = running.join(rating.withColumnsRenamed({"team": f"{side}_team", "elo": f"{side}_elo"}), ["league_id", f"{side}_team"], "left")
    home, away = (F.coalesce(f"{side}_elo", F.lit(float(cfg.initial_rating))) for side in ("home", "away"))
    running = running.withColumn("home_chance", 1 / (1 + F.pow(F.lit(10.0), (away - home - cfg.home_advantage) / 400)))
    home_won = (F.signum(F.col("home_score") - F.col("away_score")) + 1) / 2
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(True).alias("is_home"), home_won.alias("won"), F.col("home_chance").alias("chance")),
        F.struct(F.col("away_team").alias("team"), F.lit(False).alias("is_home"), (1 - home_won).alias("won"), (1 - F.col("home_chance")).alias("chance")),
    )
    sides = running.select("league_id", "season", "game_id", "to_come", "home_chance", F.inline(sides))

    rows = teams.withColumn("team", clean_code("team"))
    rows = latest_per_key(rows, ["league_id", "season", "team"], ["ingested_at"], keep=["conference", "division"])
    sides = sides.join(rows, ["league_id", "season", "team"], "left")
    records = sides.groupBy("league_id", "season", "team").agg(
        F.first("conference").alias("conference"),
        F.first("division").alias("division"),
        F.coalesce(F.sum("won"), F.lit(0.0)).alias("wins"),
        F.count_if("to_come").alias("games_left"),
        F.coalesce(F.sum(F.when(F.col("to_come"), F.col("chance"))), F.lit(0.0)).alias("to_win"),
    )
    in_division = sides.where("conference is not null and division is not null")
    titles = in_division.groupBy(*DIVISION).applyInPandas(lambda rows: simulate_titles(rows), TITLE_SCHEMA).select("league_id", "season", "team", "title_pct")
    return records.join(titles, ["league_id", "season", "team"], "left").select(
        "league_id", "season", "team", "conference", "division", "wins", "games_left", (F.col("wins") + F.col("to_win")).alias("expected_wins"), "title_pct"
    )

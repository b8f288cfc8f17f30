"""Settings of the models learned from finished games: Elo steps and situational points."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.config import EloConfig
from gridcast.operators.elo import scored_in_order
from gridcast.operators.features import SITUATION_POINTS, situation_factors
from gridcast.operators.grading import scored_games


def elo_tuning(
    games: DataFrame, k_factors: Sequence[float] = (10, 20, 30, 40), home_advantages: Sequence[float] = (0, 24, 48, 72), cfg: EloConfig = EloConfig()
) -> DataFrame:
    """How well each step size and home advantage foretells a league's results, best first.

    A league's games are read once, in order of play, while one rating per team and setting is kept.
    `loss` is the mean squared difference between the home side's chance and its result.
    """
    settings = np.array(list(product(map(float, k_factors), map(float, home_advantages))))
    steps, advantages = settings.T
    rows = scored_in_order(games).repartition("league_id").sortWithinPartitions("league_id", F.asc_nulls_last("gameday"), "week", "game_id")

    def losses(league, played, errors):
        return pd.DataFrame({"league_id": league, "k_factor": steps, "home_advantage": advantages, "games": played, "loss": errors / played})

    def replay(frames):
        league, played, errors, ratings = None, 0, np.zeros(len(settings)), {}
        for frame in frames:
            for game in frame.itertuples(index=False):
                if game.league_id != league:
                    if played:
                        yield losses(league, played, errors)
                    league, played, errors, ratings = game.league_id, 0, np.zeros(len(settings)), {}
                host, guest = (ratings.setdefault(t, np.full(len(settings), float(cfg.initial_rating))) for t in (game.home_team, game.away_team))
                missed = game.outcome - 1 / (1 + 10 ** ((guest - host - advantages) / 400))
                played, errors = played + 1, errors + missed**2
                # In place, so that a team listed against itself gains and loses the same.
                host += steps * missed
                guest -= steps * missed
        if played:
            yield losses(league, played, errors)

    schema = "league_id bigint, k_factor double, home_advantage double, games bigint, loss double"
    found = rows.select("league_id", "home_team", "away_team", "outcome").mapInPandas(replay, schema).withColumn("loss", F.round("loss", 9))
    order = Window.partitionBy("league_id").orderBy("loss", "k_factor", "home_advantage")
    return found.withColumn("rank", F.row_number().over(order))


def situational_fit(schedule: DataFrame) -> DataFrame:
    """Points that division games, roofs, cold and wind add to a game's total, by least squares.

    Every league and season has a level of its own. Only sums per season are needed for that, and one row
    of them reaches the driver. An effect that the games leave open is NULL.
    """
    names = list(SITUATION_POINTS)
    values = {**{n: c.cast("double") for n, c in situation_factors().items()}, "points": (F.col("home_score") + F.col("away_score")).cast("double")}
    games = scored_games(schedule).select("league_id", "season", *[c.alias(n) for n, c in values.items()])
    pairs = [(a, b) for i, a in enumerate(values) for b in list(values)[: i + 1]]
    sums = [F.sum(n).alias(n) for n in values] + [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]
    seasons = games.groupBy("league_id", "season").agg(F.count("*").alias("n"), *sums)
    around = [F.sum(F.col(f"{a}_{b}") - F.col(a) * F.col(b) / F.col("n")).alias(f"{a}_{b}") for a, b in pairs]
    row = seasons.agg(*[F.sum(n).alias(n) for n in names], *around).first()

    products = np.zeros((len(values),) * 2)
    for a, b in pairs:
        i, j = list(values).index(a), list(values).index(b)
        products[i, j] = products[j, i] = row[f"{a}_{b}"] or 0.0
    factors, target = products[:-1, :-1], products[:-1, -1]
    # Sums of whole numbers leave tiny remainders where a factor does not vary within any season.
    inverse = np.linalg.pinv(factors, rcond=1e-10, hermitian=True) if factors.max() > 1e-6 else np.zeros_like(factors)
    effects, settled = inverse @ target, np.abs(np.diag(inverse @ factors) - 1) < 1e-6
    out = [(n, int(row[n] or 0), float(e) if ok else None, SITUATION_POINTS[n]) for n, e, ok in zip(names, effects, settled)]
    return schedule.sparkSession.createDataFrame(out, "factor string, games bigint, effect double, fixed_effect double")

"""How good the ensemble is: weights learned from graded picks, and comparison with its members."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import ENSEMBLE_WEIGHTS
from gridcast.operators import grading as gr


def best_weights(products: np.ndarray, members: int) -> np.ndarray:
    """Weights, none negative and with sum 1, of the least squared error.

    `products` has the mean products of the members' values and, last, of the outcome. The best weights
    solve linear equations for the members that have any, so every choice of members is tried.
    """
    gram, target = products[:members, :members], products[:members, members]
    best, least = np.full(members, 1 / members), np.inf
    for size in range(1, members + 1):
        for chosen in map(list, combinations(range(members), size)):
            equations = np.ones((size + 1, size + 1))
            equations[:size, :size], equations[size, size] = gram[np.ix_(chosen, chosen)], 0
            solved = np.linalg.lstsq(equations, np.append(target[chosen], 1), rcond=None)[0][:size]
            if solved.min() < -1e-9:
                continue
            weights = np.zeros(members)
            weights[chosen] = np.maximum(solved, 0) / np.maximum(solved, 0).sum()
            if squared_error(products, weights) < least - 1e-12:
                best, least = weights, squared_error(products, weights)
    return best


def squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    """Mean squared difference between the weighted values and the outcome."""
    signed = np.append(weights, -1.0)
    return float(max(signed @ products @ signed, 0.0))


def ensemble_weight_fit(predictions: DataFrame, schedule: DataFrame, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS) -> DataFrame:
    """Learned weight of each member per market, with the loss of these and of the fixed `weights`.

    Each scored game counts once per market: with the newest run in which every member has a probability.
    Pushes and games without a line are left out. Only sums of products reach the driver.
    """
    members = list(weights)
    markets = F.array(*[F.struct(F.lit(m).alias("market"), F.col(c).alias("p")) for m, c in (("spread", "home_cover_pct"), ("total", "over_pct"))])
    rows = predictions.withColumn("member", gr.model_of()).where(F.col("member").isin(members))
    rows = rows.select("game_id", "prediction_run_id", "member", gr.predicted_instant().alias("at"), "ingested_at", F.inline(markets)).where("p is not null")
    one = rows.groupBy("market", "game_id", "prediction_run_id", "member").agg(F.max_by("p", F.struct("ingested_at", "p")).alias("p"), F.max("at").alias("at"))
    runs = one.groupBy("market", "game_id", "prediction_run_id").agg(
        F.max("at").alias("at"), *[F.max(F.when(F.col("member") == m, F.col("p"))).alias(f"p{i}") for i, m in enumerate(members)], F.count("*").alias("n")
    )
    complete = runs.where(F.col("n") == len(members))
    values = F.struct(*[f"p{i}" for i in range(len(members))])
    newest = complete.groupBy("market", "game_id").agg(F.max_by(values, F.struct("at", "prediction_run_id")).alias("p")).select("market", "game_id", "p.*")

    settled = gr.settle_markets(schedule)
    result = F.when(F.col("market") == "spread", F.col("spread_result")).otherwise(F.col("total_result"))
    outcome = F.when(result.isin("home", "over"), 1.0).when(result.isin("away", "under"), 0.0)
    seen = newest.join(settled, "game_id").withColumn(f"p{len(members)}", outcome).where(outcome.isNotNull())
    pairs = [(i, j) for i in range(len(members) + 1) for j in range(i + 1)]
    sums = seen.groupBy("market").agg(F.count("*").alias("n"), *[F.avg(F.col(f"p{i}") * F.col(f"p{j}")).alias(f"m{i}_{j}") for i, j in pairs])

    fixed = np.array([weights[m] for m in members]) / sum(weights.values())
    out = []
    for row in sums.collect():  # one row per market
        products = np.zeros((len(members) + 1,) * 2)
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"m{i}_{j}"]
        learned = best_weights(products, len(members))
        losses = squared_error(products, learned), squared_error(products, fixed)
        out += [(row["market"], m, float(w), row["n"], *losses) for m, w in zip(members, learned)]
    return predictions.sparkSession.createDataFrame(out, "market string, model_id string, weight double, observations bigint, loss double, fixed_loss double")


def newest_ensemble_runs(predictions: DataFrame) -> DataFrame:
    """Per game, one row for each model of the newest run that has an ensemble prediction of it."""
    named = predictions.withColumn("model_id", gr.model_of())
    run = F.max(F.struct(gr.predicted_instant().alias("at"), F.col("prediction_run_id"))).alias("newest")
    newest = named.where("model_id = 'ensemble'").groupBy("game_id").agg(run).select("game_id", "newest.prediction_run_id")
    return gr.latest_per_game(named.join(newest, ["game_id", "prediction_run_id"], "left_semi"))


def ensemble_vs_members(predictions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Accuracy of the ensemble and of each other model on the games that both graded, per league.

    Each game is judged by its newest run with an ensemble prediction. In a market only games count where
    both picks were right or wrong: no push and no missing pick.
    """
    grades = gr.grade_predictions(newest_ensemble_runs(predictions), schedule).select("league_id", "game_id", "model_id", "spread_correct", "total_correct")
    ensemble = grades.where("model_id = 'ensemble'").select("game_id", F.col("spread_correct").alias("spread"), F.col("total_correct").alias("total"))
    both = grades.where("model_id != 'ensemble'").join(ensemble, "game_id")
    columns = []
    for market in ("spread", "total"):
        counts = F.col(market).isNotNull() & F.col(f"{market}_correct").isNotNull()
        columns += [
            F.count_if(counts).alias(f"{market}_games"),
            F.avg(F.when(counts, F.col(market).cast("double"))).alias(f"ensemble_{market}_accuracy"),
            F.avg(F.when(counts, F.col(f"{market}_correct").cast("double"))).alias(f"member_{market}_accuracy"),
        ]
    return both.groupBy("league_id", "model_id").agg(*columns)


def accuracy_by_week(picks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Hits and accuracy of replayed picks per league, season and week, and per season (week NULL)."""
    rows = picks.select("game_id", "league_id", "season", "week", "spread_side", "total_pick").join(gr.settle_markets(schedule), "game_id")
    # The comparison is NULL without a pick or a line, and pushes count for neither side.
    rows = rows.select(
        "league_id", "season", "week",
        F.when(F.col("spread_result") != "push", F.col("spread_side") == F.col("spread_result")).alias("spread"),
        F.when(F.col("total_result") != "push", F.lower("total_pick") == F.col("total_result")).alias("total"),
    )
    counts = [c for m in ("spread", "total") for c in (F.count(m).alias(f"{m}_games"), F.count_if(m).alias(f"{m}_hits"))]
    weeks = rows.groupBy("league_id", "season", "week").agg(F.count("*").alias("games"), *counts)
    names = ["games", "spread_games", "spread_hits", "total_games", "total_hits"]
    seasons = weeks.groupBy("league_id", "season").agg(*[F.sum(n).alias(n) for n in names]).withColumn("week", F.lit(None).cast("bigint"))
    out = weeks.unionByName(seasons)
    rates = {m: F.try_divide(F.col(f"{m}_hits"), F.col(f"{m}_games")).alias(f"{m}_accuracy") for m in ("spread", "total")}
    return out.select("league_id", "season", "week", "games", "spread_games", "spread_hits", rates["spread"], "total_games", "total_hits", rates["total"])

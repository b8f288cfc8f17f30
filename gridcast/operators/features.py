"""Team-strength features: game results, scoring and EPA profiles, Elo, ratings and expected scores.

Plays are reduced to one row per game early (`game_results`), so every later feature works on
games, a table about two hundred times smaller than the plays. Profiles are grouped aggregates
with map-side partial aggregation. Elo and the logistic fit are the two sequential algorithms: Elo
streams each league's games through one task, the fit runs on one league and market per task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.config import COUNTED_GAME_TYPES, EloConfig, LogisticConfig, SimulationConfig
from gridcast.functions.columns import clamp, round_to
from gridcast.functions.dedupe import FILE_PATH, ROW_INDEX

PROFILE_KEY = ["league_id", "season", "team"]


def game_results(plays: DataFrame, keys=("game_id",), drop_unscored: bool = True) -> DataFrame:
    """Per game: teams and the maximum of each running score; games with a NULL maximum dropped.

    `keys` may add `season` to keep a game's plays of different seasons apart (partial results that
    `roll_up_results` combines); `drop_unscored=False` keeps games whose maxima are NULL.
    """
    out = plays.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in ("league_id", "season", "week", "home_team", "away_team") if c not in keys],
        F.max("total_home_score").alias("home_score"),
        F.max("total_away_score").alias("away_score"),
    )
    out = out.select("game_id", "league_id", "season", "week", "home_team", "away_team", "home_score", "away_score")
    return out.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()) if drop_unscored else out


def roll_up_results(season_results: DataFrame) -> DataFrame:
    """Per-game results from per-(game, season) partial results (maxima of maxima)."""
    return game_results(
        season_results.withColumnsRenamed({"home_score": "total_home_score", "away_score": "total_away_score"})
    )


def team_games(results: DataFrame) -> DataFrame:
    """Each game twice, once from each side: `(team, opponent, points_for, points_against, is_home)`."""
    sides = F.array(
        F.struct(
            F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
            F.col("home_score").alias("points_for"), F.col("away_score").alias("points_against"),
            F.lit(True).alias("is_home"),
        ),
        F.struct(
            F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
            F.col("away_score").alias("points_for"), F.col("home_score").alias("points_against"),
            F.lit(False).alias("is_home"),
        ),
    )
    keep = [c for c in ("game_id", "league_id", "season", "week") if c in results.columns]
    return results.select(*keep, F.inline(sides))


def scoring_profiles(results: DataFrame, keys=PROFILE_KEY, unknown_std: float = 10.0) -> DataFrame:
    """Per team: games, mean and sample deviation of points for and against (10.0 after one game)."""
    tg = team_games(results)
    return tg.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("points_for").alias("pf_mean"),
        F.avg("points_against").alias("pa_mean"),
        F.coalesce(F.stddev_samp("points_for"), F.lit(unknown_std)).alias("pf_std"),
        F.coalesce(F.stddev_samp("points_against"), F.lit(unknown_std)).alias("pa_std"),
    )


def shrunk_profiles(profiles: DataFrame, prior_games: int = 4, group=("league_id", "season")) -> DataFrame:
    """Means shrunk toward the unweighted league mean of team means by `games/(games+prior_games)`."""
    w = F.col("games") / (F.col("games") + F.lit(prior_games))
    league = Window.partitionBy(*group)
    return profiles.withColumns(
        {
            "pf_mean": w * F.col("pf_mean") + (F.lit(1.0) - w) * F.avg("pf_mean").over(league),
            "pa_mean": w * F.col("pa_mean") + (F.lit(1.0) - w) * F.avg("pa_mean").over(league),
        }
    )


def epa_profiles(plays: DataFrame) -> DataFrame:
    """Per team: offensive plays and mean EPA, defensive mean EPA (NULL EPA as 0), net = off - def."""
    epa = F.coalesce(F.col("epa"), F.lit(0.0))
    off = (
        plays.where(F.col("posteam").isNotNull())
        .groupBy("league_id", "season", F.col("posteam").alias("team"))
        .agg(F.count(F.lit(1)).alias("plays"), F.avg(epa).alias("off_epa"))
    )
    de = (
        plays.where(F.col("defteam").isNotNull())
        .groupBy("league_id", "season", F.col("defteam").alias("team"))
        .agg(F.avg(epa).alias("def_epa"))
    )
    both = off.join(de, PROFILE_KEY, "full_outer")
    return both.select(
        *PROFILE_KEY,
        F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("off_epa", F.lit(0.0)).alias("off_epa"),
        F.coalesce("def_epa", F.lit(0.0)).alias("def_epa"),
    ).withColumn("net_epa", F.col("off_epa") - F.col("def_epa"))


# ---------------------------------------------------------------------------------------------
# Elo: games stream through in order; only the standings of one league are held.

ELO_SCHEMA = "league_id bigint, team string, elo double, games bigint"


def _standings(league: int, table: dict[str, list]) -> pd.DataFrame:
    teams = pd.DataFrame.from_dict(table, orient="index", columns=["elo", "games"]).rename_axis("team").reset_index()
    return teams.assign(league_id=league, elo=teams["elo"].round(1))[["league_id", "team", "elo", "games"]]


def elo_ratings(games: DataFrame, cfg: EloConfig = EloConfig()) -> DataFrame:
    """Elo from replaying scored counted games per league in `(gameday, week, game_id)` order.

    Games are sorted by league and order of play, so a task reads them batch by batch and keeps one
    rating per team: memory follows the number of teams, not of games. Every team starts at the initial
    rating and is never reset. `gameday` may be a date or text.
    """
    counted = F.col("game_type").isin(list(COUNTED_GAME_TYPES))
    outcome = (F.signum(F.col("home_score") - F.col("away_score")) + 1) / 2
    scored = games.where(counted & outcome.isNotNull()).select(
        "league_id", F.col("gameday").cast("string").alias("gameday"), "week", "game_id", "home_team", "away_team", outcome.alias("outcome")
    )
    played = scored.repartition("league_id").sortWithinPartitions("league_id", F.asc_nulls_last("gameday"), "week", "game_id")

    def replay(frames):
        league, table = None, {}
        for frame in frames:
            for game in frame.itertuples(index=False):
                if game.league_id != league:
                    if table:
                        yield _standings(league, table)
                    league, table = game.league_id, {}
                host, guest = (table.setdefault(t, [float(cfg.initial_rating), 0]) for t in (game.home_team, game.away_team))
                odds = 10 ** ((host[0] - guest[0] + cfg.home_advantage) / 400)
                won = cfg.k_factor * (game.outcome - odds / (1 + odds))
                for side, change in ((host, won), (guest, -won)):
                    side[0] += change
                    side[1] += 1
        if table:
            yield _standings(league, table)

    return played.select("league_id", "home_team", "away_team", "outcome").mapInPandas(replay, ELO_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Power ratings.


def ratings_snapshot(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """One rating row per team for each target `(league_id, season, week)`.

    The snapshot week is the target week if its season has it, else the season's highest week,
    else the previous season's highest week, else there is none. Among repeated team rows of that
    week the last in input order wins (`ratings` must carry its file-order columns).
    """
    weeks = ratings.select("league_id", "season", "week").distinct()
    season_max = weeks.groupBy("league_id", "season").agg(F.max("week").alias("max_week"))
    t = targets.select(
        "league_id", F.col("season").alias("target_season"), F.col("week").alias("target_week")
    ).distinct()
    exact = t.join(
        weeks.select("league_id", F.col("season").alias("target_season"), F.col("week").alias("target_week")),
        ["league_id", "target_season", "target_week"],
        "left_semi",
    ).select("*", F.col("target_season").alias("season"), F.col("target_week").alias("week"), F.lit(0).alias("rank"))

    def season_fallback(offset: int, rank: int) -> DataFrame:
        m = season_max.select(
            "league_id", (F.col("season") + offset).alias("target_season"),
            "season", F.col("max_week").alias("week"),
        )
        return t.join(m, ["league_id", "target_season"]).withColumn("rank", F.lit(rank))

    chosen = (
        exact.unionByName(season_fallback(0, 1))
        .unionByName(season_fallback(1, 2))
        .groupBy("league_id", "target_season", "target_week")
        .agg(F.min_by(F.struct("season", "week"), "rank").alias("snap"))
        .select("league_id", "target_season", "target_week", "snap.season", "snap.week")
    )
    last = (
        ratings.groupBy("league_id", "season", "week", "team")
        .agg(F.max_by("nfelo", F.struct(F.col(FILE_PATH), F.col(ROW_INDEX))).alias("nfelo"))
    )
    return chosen.join(last, ["league_id", "season", "week"]).select(
        "league_id", "target_season", "target_week", "team", "season", "week", "nfelo"
    )


# ---------------------------------------------------------------------------------------------
# Expected scores of a slate.


def matchup_expectation(
    slate: DataFrame, profiles: DataFrame, cfg: SimulationConfig = SimulationConfig(), profile_season: Column | None = None
) -> DataFrame:
    """Expected points of each slate game from both teams' profiles.

    Profiles are joined on `(league_id, season, team)` where the season is `profile_season`
    (default: the game's prior season). Unknown teams get the default mean and deviation and 0 games.
    Adds `pbp_home`, `pbp_away`, `home_std`, `away_std` and the rounded profile snapshot columns.
    """
    ps = profile_season if profile_season is not None else F.col("season") - 1
    s = slate.withColumn("_pseason", ps)

    def side(prefix: str) -> DataFrame:
        return profiles.select(
            "league_id",
            F.col("season").alias("_pseason"),
            F.col("team").alias(f"{prefix}_team"),
            *[F.col(c).alias(f"_{prefix}_{c}") for c in ("games", "pf_mean", "pa_mean", "pf_std", "pa_std")],
        )

    j = s.join(side("home"), ["league_id", "_pseason", "home_team"], "left").join(
        side("away"), ["league_id", "_pseason", "away_team"], "left"
    )
    mean, std = F.lit(cfg.unknown_mean), F.lit(cfg.unknown_std)

    def g(name: str, default):
        return F.coalesce(F.col(name), default)

    hpf, hpa, apf, apa = g("_home_pf_mean", mean), g("_home_pa_mean", mean), g("_away_pf_mean", mean), g("_away_pa_mean", mean)
    hpfs, hpas, apfs, apas = g("_home_pf_std", std), g("_home_pa_std", std), g("_away_pf_std", std), g("_away_pa_std", std)
    out = j.withColumns(
        {
            "pbp_home": (hpf + apa) / 2 + F.lit(cfg.home_field_advantage),
            "pbp_away": (apf + hpa) / 2,
            "home_std": (hpfs + apas) / 2,
            "away_std": (apfs + hpas) / 2,
            "home_profile_games": F.coalesce(F.col("_home_games"), F.lit(0)).cast("bigint"),
            "away_profile_games": F.coalesce(F.col("_away_games"), F.lit(0)).cast("bigint"),
            "home_profile_pf_mean": round_to(hpf, 2),
            "home_profile_pa_mean": round_to(hpa, 2),
            "away_profile_pf_mean": round_to(apf, 2),
            "away_profile_pa_mean": round_to(apa, 2),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_home_") or c.startswith("_away_")], "_pseason")


def rating_blend(
    matchup: DataFrame,
    rating_games: DataFrame,
    snapshot: DataFrame | None,
    blend: float | Column = 0.30,
    cfg: SimulationConfig = SimulationConfig(),
) -> DataFrame:
    """Move `(pbp_home, pbp_away)` toward the rating view by the clamped weight `blend`.

    With a rating line L and total T (total line, else 45) the target is `((T-L)/2, (T+L)/2)`.
    Else with both ratings (snapshot, else the game's starting ratings) the margin moves toward
    `(Rh - Ra)/18.5` with the total kept. Else, or with a weight of 0 or less, nothing changes and
    the rating outputs stay NULL. Adds `nfelo_home`, `nfelo_away` (blended), `nfelo_line`,
    `nfelo_rating_home`, `nfelo_rating_away`.
    """
    w = clamp(blend if isinstance(blend, Column) else F.lit(float(blend)), 0.0, 1.0)
    rg = rating_games.select(
        "game_id",
        F.col("nfelo_home_line_close").alias("nfelo_line"),
        F.col("starting_nfelo_home").alias("_start_home"),
        F.col("starting_nfelo_away").alias("_start_away"),
    )
    j = matchup.join(rg, "game_id", "left")
    if snapshot is not None:
        snap = snapshot.select(
            "league_id", F.col("target_season").alias("season"), F.col("target_week").alias("week"), "team", "nfelo"
        )
        j = j.join(
            snap.withColumnRenamed("team", "home_team").withColumnRenamed("nfelo", "_snap_home"),
            ["league_id", "season", "week", "home_team"],
            "left",
        ).join(
            snap.withColumnRenamed("team", "away_team").withColumnRenamed("nfelo", "_snap_away"),
            ["league_id", "season", "week", "away_team"],
            "left",
        )
        rh = F.coalesce(F.col("_snap_home"), F.col("_start_home"))
        ra = F.coalesce(F.col("_snap_away"), F.col("_start_away"))
    else:
        rh, ra = F.col("_start_home"), F.col("_start_away")
    h, a = F.col("pbp_home"), F.col("pbp_away")
    t = F.coalesce(F.col("total_line"), F.lit(cfg.default_total))
    line = F.col("nfelo_line")
    margin = h - a
    target_margin = (rh - ra) / F.lit(cfg.rating_points_per_margin)
    new_margin = margin + w * (target_margin - margin)
    active = w > 0
    use_line = active & line.isNotNull()
    use_rating = active & line.isNull() & rh.isNotNull() & ra.isNotNull()
    return j.withColumns(
        {
            "nfelo_home": F.when(use_line, h + w * ((t - line) / 2 - h))
            .when(use_rating, (h + a + new_margin) / 2)
            .otherwise(h),
            "nfelo_away": F.when(use_line, a + w * ((t + line) / 2 - a))
            .when(use_rating, (h + a - new_margin) / 2)
            .otherwise(a),
            "nfelo_rating_home": F.when(active, rh),
            "nfelo_rating_away": F.when(active, ra),
            "nfelo_line": F.when(active, line),
        }
    ).drop("_start_home", "_start_away", "_snap_home", "_snap_away")


def market_blend(df: DataFrame, h: str, a: str, blend: float | Column = 0.35) -> DataFrame:
    """Move `(h, a)` toward the market's implied scores `((T+M)/2, (T-M)/2)` by the clamped weight.

    `M = -home_spread` (else the model's own margin), `T = total_line` (else the model's total).
    Adds `market_home`, `market_away`.
    """
    w = clamp(blend if isinstance(blend, Column) else F.lit(float(blend)), 0.0, 1.0)
    hc, ac = F.col(h), F.col(a)
    m = F.coalesce(-F.col("home_spread"), hc - ac)
    t = F.coalesce(F.col("total_line"), hc + ac)
    return df.withColumns(
        {"market_home": hc + w * ((t + m) / 2 - hc), "market_away": ac + w * ((t - m) / 2 - ac)}
    )


# Points that each situation adds to a game's total.
SITUATION_POINTS = {"division": -1.0, "roof": 1.5, "cold": -2.0, "wind": -1.0}


def situation_factors() -> dict[str, Column]:
    """Whether each situation holds for a game; under a roof and where it is unknown, weather counts for nothing."""
    roof = F.coalesce(F.lower("roof").isin("dome", "closed"), F.lit(False))
    found = {"division": F.col("div_game") == 1, "roof": roof, "cold": ~roof & (F.col("temp") < 40), "wind": ~roof & (F.col("wind") >= 15)}
    return {name: F.coalesce(holds, F.lit(False)).cast("int") for name, holds in found.items()}


def situational_adjustment(schedule: DataFrame) -> DataFrame:
    """Points adjustment per game: division game -1; dome or closed roof +1.5; else cold -2, wind -1."""
    points = [holds * SITUATION_POINTS[name] for name, holds in situation_factors().items()]
    return schedule.select("game_id", reduce(Column.__add__, points).alias("situational_adj"))


# ---------------------------------------------------------------------------------------------
# Line-relative training and the logistic fit.


def line_training_set(results: DataFrame, odds: DataFrame) -> DataFrame:
    """Past games with features against the closing line and cover/over labels.

    Spread rows: `[margin - M, M, home_spread, total - T (0 without T)]`, label home covered.
    Total rows: `[T, total - T]`, label over. Pushes and missing lines are left out.
    """
    lines = odds.select(
        "game_id",
        (-F.col("spread_line")).alias("home_spread"),
        "total_line",
    )
    j = results.join(lines, "game_id", "inner")
    margin = F.col("home_score") - F.col("away_score")
    total = F.col("home_score") + F.col("away_score")
    m = -F.col("home_spread")
    t = F.col("total_line")
    spread = j.where(F.col("home_spread").isNotNull() & (margin + F.col("home_spread") != 0)).select(
        "game_id", "league_id", "season", "week",
        F.lit("spread").alias("market"),
        F.array(margin - m, m, F.col("home_spread"), F.coalesce(total - t, F.lit(0.0))).alias("features"),
        (margin + F.col("home_spread") > 0).cast("int").alias("label"),
    )
    tot = j.where(t.isNotNull() & (total != t)).select(
        "game_id", "league_id", "season", "week",
        F.lit("total").alias("market"),
        F.array(t, total - t).alias("features"),
        (total > t).cast("int").alias("label"),
    )
    return spread.unionByName(tot)


FIT_SCHEMA = "league_id bigint, market string, weights array<double>, rows bigint"


def _fit_group(cfg: LogisticConfig):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["count"].sum() < cfg.min_rows:
            return pd.DataFrame(columns=["league_id", "market", "weights", "rows"], dtype=object)
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        order = np.lexsort((pdf["label"].to_numpy(), *x.T))
        x, y = x[order], pdf["label"].to_numpy(dtype=float)[order]
        share = pdf["count"].to_numpy(dtype=float)[order]
        n = share.sum()
        share /= n
        w = np.zeros(x.shape[1])
        for _ in range(cfg.epochs):
            z = np.clip(x @ w, -cfg.logit_clip, cfg.logit_clip)
            p = 1.0 / (1.0 + np.exp(-z))
            w = w - cfg.learning_rate * (x.T @ (share * (p - y)) + cfg.l2 * w)
        return pd.DataFrame(
            {"league_id": [pdf["league_id"].iloc[0]], "market": [pdf["market"].iloc[0]], "weights": [list(w)], "rows": [int(n)]}
        )

    return fit


def logistic_fit(training: DataFrame, cfg: LogisticConfig = LogisticConfig()) -> DataFrame:
    """One logistic model per `(league_id, market)`: full-batch gradient descent, no intercept.

    Games with equal features and label are counted first and weigh by their count, which gives the same
    gradient. Scores and half-point lines take few values, so what a task holds does not grow with the
    games of a league. A market with fewer than `min_rows` rows gets no model.
    """
    counted = training.groupBy("league_id", "market", "features", "label").count()
    return counted.groupBy("league_id", "market").applyInPandas(_fit_group(cfg), FIT_SCHEMA)

"""Model families that price spreads and totals for a slate of games, and the ensemble.

Every model maps a slate (one row per game with its lines) plus shared feature tables to the same
pick-row shape (`PICK_COLUMNS`). Probabilities are Column expressions (closed-form normal law,
logistic scores) or per-game generators: each game row expands into its `n` Monte Carlo draws or its
61 x 61 Poisson score grid inside the task that holds it and is summed back map-side, so neither
needs a join or a broadcast and only one partial row per game leaves a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import ENSEMBLE_WEIGHTS, MODEL_IDS, ModelConfig, SimulationConfig
from gridcast.functions.columns import normal_cdf, round_to, sigmoid
from gridcast.operators import features as feat
from gridcast.session import stored

# Columns shared by every model's pick rows, in output order.
PICK_COLUMNS = (
    "game_id", "league_id", "season", "week", "game_type", "gameday", "kickoff_et",
    "away_abbr", "home_abbr", "away_spread", "home_spread", "total_line", "bookmaker",
    "proj_away_score", "proj_home_score", "proj_total",
    "away_cover_pct", "home_cover_pct", "over_pct", "under_pct",
    "spread_pick", "spread_side", "spread_confidence", "total_pick", "total_confidence",
    "model_id",
    "home_profile_games", "home_profile_pf_mean", "home_profile_pa_mean",
    "away_profile_games", "away_profile_pf_mean", "away_profile_pa_mean",
)

PROBABILITY_COLUMNS = ("home_cover_pct", "away_cover_pct", "over_pct", "under_pct")


# ---------------------------------------------------------------------------------------------
# Probabilities.


def normal_probabilities(df: DataFrame, margin: Column, total: Column, home_std: Column, away_std: Column) -> DataFrame:
    """Closed-form cover and over/under probabilities under a normal law of margin and total.

    `s = max(1, sqrt(home_std^2 + away_std^2))`; `home_cover = Phi((margin - M)/s)` with
    `M = -home_spread`; `under = Phi((T - total)/s)`; complements for the other sides. A missing line
    gives NULL for its market.
    """
    s = F.greatest(F.lit(1.0), F.sqrt(home_std * home_std + away_std * away_std))
    m = -F.col("home_spread")
    t = F.col("total_line")
    home_cover = normal_cdf((margin - m) / s)
    under = normal_cdf((t - total) / s)
    return df.withColumns(
        {
            "home_cover_pct": home_cover,
            "away_cover_pct": F.when(home_cover.isNotNull(), F.lit(1.0) - home_cover),
            "under_pct": under,
            "over_pct": F.when(under.isNotNull(), F.lit(1.0) - under),
        }
    )


def _uniform(seed: int, stream: int) -> Column:
    """A uniform in (0, 1) from a 53-bit slice of xxhash64(seed, stream, i), i the draw index."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), F.col("i"))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def normal_draw_columns(seed: int) -> tuple[Column, Column]:
    """Two independent standard normal draws (Box-Muller) for draw index column `i`.

    The draws depend only on `(seed, i)`, never on the game or the partitioning, so every game sees
    the same `n` draws and a rerun reproduces every share exactly.
    """
    u1, u2 = _uniform(seed, 1), _uniform(seed, 2)
    r = F.sqrt(F.lit(-2.0) * F.log(u1))
    return r * F.cos(F.lit(2 * math.pi) * u2), r * F.sin(F.lit(2 * math.pi) * u2)


def _spread_partitions(df: DataFrame) -> int:
    """Number of partitions to spread per-game generators over: the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def sampled_probabilities(
    slate: DataFrame, home: str, away: str, home_std: str, away_std: str, cfg: SimulationConfig = SimulationConfig(),
    keys=("game_id",),
) -> DataFrame:
    """Cover and over/under shares from `n` independent normal score draws per side.

    Deviations are floored at `std_floor`; scores are clipped at 0 and not rounded; all comparisons
    are strict. Each game row is expanded to its `n` draws inside the task that holds it (a
    generator, not a join) and the shares are combined map-side, so only one partial row per game
    and task is shuffled. Games are spread over tasks by key first, so a slate of many games uses
    every core: the slate itself is tiny, so it is split into a fixed number of partitions (one
    per core) that adaptive execution does not merge back.
    """
    floor = F.lit(cfg.std_floor)
    keys = list(keys)
    g = slate.select(
        *keys,
        F.col(home).alias("_h"),
        F.col(away).alias("_a"),
        F.greatest(F.col(home_std), floor).alias("_hs"),
        F.greatest(F.col(away_std), floor).alias("_as"),
        "home_spread",
        "away_spread",
        "total_line",
    ).repartition(_spread_partitions(slate), *keys)
    x = g.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(cfg.n_simulations - 1))))
    z_home, z_away = normal_draw_columns(cfg.random_seed)
    hs = F.greatest(F.col("_h") + F.col("_hs") * z_home, F.lit(0.0))
    as_ = F.greatest(F.col("_a") + F.col("_as") * z_away, F.lit(0.0))
    x = x.select(*keys, "home_spread", "away_spread", "total_line", hs.alias("hs"), as_.alias("as_"))

    def share(cond: Column) -> Column:
        # A NULL condition (no line) stays NULL, so a market without a line gets no probability.
        return F.avg(cond.cast("double"))

    probs = x.groupBy(*keys).agg(
        share(F.col("hs") - F.col("as_") + F.col("home_spread") > 0).alias("home_cover_pct"),
        share(F.col("as_") - F.col("hs") + F.col("away_spread") > 0).alias("away_cover_pct"),
        share(F.col("hs") + F.col("as_") > F.col("total_line")).alias("over_pct"),
        share(F.col("hs") + F.col("as_") < F.col("total_line")).alias("under_pct"),
    )
    return slate.join(probs, keys, "left")


def poisson_pmf(rate: Column, max_points: int) -> Column:
    """Array of Poisson probabilities of `0..max_points` points at `rate` (log-space, ln k! summed)."""
    ks = F.sequence(F.lit(0), F.lit(max_points))
    lnfact = lambda k: F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0), lambda acc, j: acc + F.log(j))
    return F.transform(ks, lambda k: F.exp(k * F.log(rate) - rate - F.when(k == 0, F.lit(0.0)).otherwise(lnfact(k))))


def poisson_probabilities(slate: DataFrame, home: str, away: str, max_points: int = 60) -> DataFrame:
    """Probabilities from independent Poisson scores summed over the `0..max_points` grid.

    Rates are at least 0.5. Mass where an inequality is an equality (a push) or outside the grid
    counts for neither side; nothing is renormalized. Each game's two probability arrays are
    expanded into its score grid inside its own task and summed map-side.
    """
    g = slate.select(
        "game_id",
        poisson_pmf(F.greatest(F.col(home), F.lit(0.5)), max_points).alias("_ph"),
        poisson_pmf(F.greatest(F.col(away), F.lit(0.5)), max_points).alias("_pa"),
        "home_spread",
        "away_spread",
        "total_line",
    ).repartition(_spread_partitions(slate), "game_id")
    x = g.select("game_id", "home_spread", "away_spread", "total_line", "_pa", F.posexplode("_ph").alias("i", "p_i"))
    x = x.select("game_id", "home_spread", "away_spread", "total_line", "i", "p_i", F.posexplode("_pa").alias("j", "p_j"))
    x = x.select("game_id", "home_spread", "away_spread", "total_line", "i", "j", (F.col("p_i") * F.col("p_j")).alias("p"))

    def mass(line: str, cond: Column) -> Column:
        return F.when(F.first(F.col(line)).isNotNull(), F.sum(F.when(cond, F.col("p")).otherwise(0.0)))

    probs = x.groupBy("game_id").agg(
        mass("home_spread", F.col("i") - F.col("j") + F.col("home_spread") > 0).alias("home_cover_pct"),
        mass("away_spread", F.col("j") - F.col("i") + F.col("away_spread") > 0).alias("away_cover_pct"),
        mass("total_line", F.col("i") + F.col("j") > F.col("total_line")).alias("over_pct"),
        mass("total_line", F.col("i") + F.col("j") < F.col("total_line")).alias("under_pct"),
    )
    return slate.join(probs, "game_id", "left")


def pick_sides(df: DataFrame) -> DataFrame:
    """The likelier side of each market with its probability as confidence; ties go to home and OVER."""
    hc, ac, ov, un = (F.col(c) for c in ("home_cover_pct", "away_cover_pct", "over_pct", "under_pct"))
    spread_ok = hc.isNotNull() & ac.isNotNull()
    total_ok = ov.isNotNull() & un.isNotNull()
    side = F.when(spread_ok, F.when(hc >= ac, "home").otherwise("away"))
    return df.withColumns(
        {
            "spread_side": side,
            "spread_pick": F.when(side == "home", F.col("home_abbr")).when(side == "away", F.col("away_abbr")),
            "spread_confidence": F.when(spread_ok, F.greatest(hc, ac)),
            "total_pick": F.when(total_ok, F.when(ov >= un, "OVER").otherwise("UNDER")),
            "total_confidence": F.when(total_ok, F.greatest(ov, un)),
        }
    )


def pick_rows(df: DataFrame, model_id: str | Column, home: str, away: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """The common pick row: picks made first, then projections to 2 dp and probabilities to 4 dp."""
    picked = pick_sides(df)
    mid = model_id if isinstance(model_id, Column) else F.lit(model_id)
    values = {
        "proj_home_score": round_to(F.col(home), 2),
        "proj_away_score": round_to(F.col(away), 2),
        "proj_total": round_to(F.col(home) + F.col(away), 2),
        "spread_confidence": round_to("spread_confidence", 4),
        "total_confidence": round_to("total_confidence", 4),
        "model_id": mid,
        **{c: round_to(c, 4) for c in PROBABILITY_COLUMNS},
    }
    picked = picked.withColumns(values)
    extras = [v.alias(k) for k, v in (extra or {}).items()]
    return picked.select(*[F.col(c) for c in PICK_COLUMNS], *extras)


# ---------------------------------------------------------------------------------------------
# Model inputs and families.


@dataclass
class ModelInputs:
    """Shared features of one slate.

    `slate` has one row per game with `game_id, league_id, season, week, game_type, gameday,
    kickoff_et, home_team, away_team, home_spread, away_spread, total_line, bookmaker` and a
    `profile_season` column naming the season of the profiles to use. The feature tables are keyed
    by `(league_id, season, team)` except `elo` `(league_id, team)` and `weights`
    `(league_id, market)`.
    """

    slate: DataFrame
    profiles: DataFrame
    epa: DataFrame | None = None
    elo: DataFrame | None = None
    weights: DataFrame | None = None
    rating_games: DataFrame | None = None
    snapshot: DataFrame | None = None
    situational: DataFrame | None = None
    config: ModelConfig = field(default_factory=ModelConfig)

    def matchup(self, profiles: DataFrame | None = None) -> DataFrame:
        s = self.slate
        if "home_abbr" not in s.columns:
            s = s.withColumns({"home_abbr": F.col("home_team"), "away_abbr": F.col("away_team")})
        return feat.matchup_expectation(
            s, profiles if profiles is not None else self.profiles, self.config.simulation, F.col("profile_season")
        )


def _stages(df: DataFrame) -> dict[str, Column]:
    return {
        "pbp_proj_home": round_to("pbp_home", 2),
        "pbp_proj_away": round_to("pbp_away", 2),
        "nfelo_proj_home": round_to("nfelo_home", 2),
        "nfelo_proj_away": round_to("nfelo_away", 2),
        "market_proj_home": round_to("market_home", 2),
        "market_proj_away": round_to("market_away", 2),
    }


def monte_carlo_stages(inp: ModelInputs, nfelo_blend: float | Column | None = None) -> DataFrame:
    """Play-based expectation, rating blend and market blend: the three projection stages."""
    cfg = inp.config.simulation
    m = inp.matchup()
    blend = cfg.nfelo_blend if nfelo_blend is None else nfelo_blend
    if inp.rating_games is not None:
        m = feat.rating_blend(m, inp.rating_games, inp.snapshot, blend, cfg)
    else:
        m = m.withColumns({"nfelo_home": F.col("pbp_home"), "nfelo_away": F.col("pbp_away")})
    return feat.market_blend(m, "nfelo_home", "nfelo_away", cfg.market_blend)


def model_monte_carlo(inp: ModelInputs, nfelo_blend: float | Column | None = None, keys=("game_id",)) -> DataFrame:
    """Seeded Monte Carlo: stages, then normal draws around the market-stage means.

    `keys` identify one slate row (add a parameter column such as a blend weight to score several
    parameter sets in one plan).
    """
    staged = monte_carlo_stages(inp, nfelo_blend)
    probs = sampled_probabilities(staged, "market_home", "market_away", "home_std", "away_std", inp.config.simulation, keys)
    extra = _stages(probs)
    extra.update({k: F.col(k) for k in keys if k != "game_id"})
    return pick_rows(probs, "monte_carlo", "market_home", "market_away", extra)


def _normal_model(df: DataFrame, home: Column, away: Column, margin: Column, total: Column) -> DataFrame:
    return normal_probabilities(
        df.withColumns({"_proj_home": home, "_proj_away": away}), margin, total, F.col("home_std"), F.col("away_std")
    )


def model_poisson(inp: ModelInputs) -> DataFrame:
    m = inp.matchup()
    return pick_rows(poisson_probabilities(m, "pbp_home", "pbp_away"), "poisson", "pbp_home", "pbp_away")


def model_elo(inp: ModelInputs) -> DataFrame:
    """Margin from the Elo difference with home advantage, total 44, normal law."""
    c = inp.config.elo
    m = inp.matchup()
    elo = inp.elo.select("league_id", "team", "elo")
    m = m.join(elo.withColumnRenamed("team", "home_team").withColumnRenamed("elo", "_rh"), ["league_id", "home_team"], "left")
    m = m.join(elo.withColumnRenamed("team", "away_team").withColumnRenamed("elo", "_ra"), ["league_id", "away_team"], "left")
    init = F.lit(c.initial_rating)
    margin = (F.coalesce("_rh", init) + F.lit(c.home_advantage) - F.coalesce("_ra", init)) / F.lit(c.points_per_margin)
    m = m.withColumn("_margin", margin)
    base = F.lit(c.base_total)
    df = _normal_model(m, (base + F.col("_margin")) / 2, (base - F.col("_margin")) / 2, F.col("_margin"), base)
    return pick_rows(df, "elo", "_proj_home", "_proj_away", {"elo_proj_margin": F.col("_margin")})


def model_epa_margin(inp: ModelInputs) -> DataFrame:
    """Margin from EPA per play of the profile season (0 for unknown teams) plus home advantage."""
    cfg = inp.config
    m = inp.matchup()
    e = inp.epa.select("league_id", F.col("season").alias("profile_season"), "team", "off_epa", "def_epa")
    m = m.join(
        e.select("league_id", "profile_season", F.col("team").alias("home_team"),
                 F.col("off_epa").alias("_ho"), F.col("def_epa").alias("_hd")),
        ["league_id", "profile_season", "home_team"], "left",
    ).join(
        e.select("league_id", "profile_season", F.col("team").alias("away_team"),
                 F.col("off_epa").alias("_ao"), F.col("def_epa").alias("_ad")),
        ["league_id", "profile_season", "away_team"], "left",
    )
    z = F.lit(0.0)
    ho, hd, ao, ad = (F.coalesce(F.col(c), z) for c in ("_ho", "_hd", "_ao", "_ad"))
    margin = F.lit(cfg.epa_points_per_play) * ((ho - ad) - (ao - hd)) + F.lit(cfg.simulation.home_field_advantage)
    m = m.withColumn("_margin", margin)
    base = F.lit(cfg.elo.base_total)
    df = _normal_model(m, (base + F.col("_margin")) / 2, (base - F.col("_margin")) / 2, F.col("_margin"), base)
    return pick_rows(df, "epa_margin", "_proj_home", "_proj_away", {"epa_proj_margin": F.col("_margin")})


def model_line_relative(inp: ModelInputs) -> DataFrame:
    """Logistic scores of how games finish against the line; no fitted weights gives NULL."""
    m = inp.matchup()
    w = inp.weights
    m = m.join(
        w.where(F.col("market") == "spread").select("league_id", F.col("weights").alias("_ws")), "league_id", "left"
    ).join(w.where(F.col("market") == "total").select("league_id", F.col("weights").alias("_wt")), "league_id", "left")
    h, a = F.col("pbp_home"), F.col("pbp_away")
    mk = -F.col("home_spread")
    ws, wt = F.col("_ws"), F.col("_wt")
    spread_score = ws[0] * (h - a - mk) + ws[1] * mk + ws[2] * F.col("home_spread") + ws[3] * F.lit(0.0)
    total_score = wt[0] * F.col("total_line") + wt[1] * F.lit(0.0)
    hc, ov = sigmoid(spread_score), sigmoid(total_score)
    df = m.withColumns(
        {
            "home_cover_pct": hc,
            "away_cover_pct": F.lit(1.0) - hc,
            "over_pct": ov,
            "under_pct": F.lit(1.0) - ov,
        }
    )
    return pick_rows(df, "line_relative", "pbp_home", "pbp_away")


def model_shrinkage(inp: ModelInputs) -> DataFrame:
    """Normal law on profiles shrunk toward the league mean."""
    shrunk = feat.shrunk_profiles(inp.profiles, inp.config.shrinkage_prior_games)
    m = inp.matchup(shrunk)
    h, a = F.col("pbp_home"), F.col("pbp_away")
    df = _normal_model(m, h, a, h - a, h + a)
    extra = {"shrinkage_prior_games": (F.col("home_profile_games") + F.col("away_profile_games")).cast("bigint")}
    return pick_rows(df, "shrinkage_profile", "_proj_home", "_proj_away", extra)


def model_situational(inp: ModelInputs) -> DataFrame:
    """Normal law after adding half of the situational adjustment to each side."""
    m = inp.matchup().join(inp.situational, "game_id", "left")
    adj = F.coalesce(F.col("situational_adj"), F.lit(0.0))
    h, a = F.col("pbp_home") + adj / 2, F.col("pbp_away") + adj / 2
    df = _normal_model(m, h, a, h - a, h + a)
    return pick_rows(df, "situational_total", "_proj_home", "_proj_away", {"situational_total_adj": adj})


def model_normal(inp: ModelInputs) -> DataFrame:
    """Plain normal law on the play-based expectation (the building block of the alternatives)."""
    m = inp.matchup()
    h, a = F.col("pbp_home"), F.col("pbp_away")
    return _normal_model(m, h, a, h - a, h + a)


FAMILIES = {
    "monte_carlo": model_monte_carlo,
    "poisson": model_poisson,
    "elo": model_elo,
    "epa_margin": model_epa_margin,
    "line_relative": model_line_relative,
    "shrinkage_profile": model_shrinkage,
    "situational_total": model_situational,
}


def model_ensemble(picks: DataFrame, group=("prediction_run_id", "game_id"), weights: dict | None = None) -> DataFrame:
    """Weighted mean of the families' probabilities and projections per game, with new picks.

    For each column the mean is taken over models whose value is not NULL, with the weights
    renormalized over those models. `ensemble_models` lists the contributing ids, sorted.
    """
    weights = weights or ENSEMBLE_WEIGHTS
    wmap = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
    mid = F.coalesce(F.col("model_id"), F.lit("monte_carlo"))
    p = picks.withColumn("_mid", mid).where(F.col("_mid").isin(list(weights))).withColumn("_w", wmap[F.col("_mid")])
    group = [g for g in group if g in p.columns]

    def wmean(c: str) -> Column:
        has = F.col(c).isNotNull() & (F.col("_w") > 0)
        return F.try_divide(F.sum(F.when(has, F.col("_w") * F.col(c))), F.sum(F.when(has, F.col("_w"))))

    context = [c for c in PICK_COLUMNS if c in p.columns and c not in group and c not in PROBABILITY_COLUMNS
               and not c.startswith("proj_") and c not in ("spread_pick", "spread_side", "spread_confidence",
                                                         "total_pick", "total_confidence", "model_id")]
    agg = p.groupBy(*group).agg(
        *[wmean(c).alias(c) for c in ("proj_home_score", "proj_away_score", *PROBABILITY_COLUMNS)],
        *[F.max_by(F.col(c), F.col("_w")).alias(c) for c in context],
        F.array_join(F.array_sort(F.collect_set("_mid")), ",").alias("ensemble_models"),
    )
    picked = pick_sides(agg)
    out = picked.withColumns(
        {
            "proj_home_score": round_to("proj_home_score", 2),
            "proj_away_score": round_to("proj_away_score", 2),
            "proj_total": round_to(F.col("proj_home_score") + F.col("proj_away_score"), 2),
            "spread_confidence": round_to("spread_confidence", 4),
            "total_confidence": round_to("total_confidence", 4),
            "model_id": F.lit("ensemble"),
            **{c: round_to(c, 4) for c in PROBABILITY_COLUMNS},
        }
    )
    cols = [c for c in PICK_COLUMNS if c in out.columns]
    return out.select(*cols, *[g for g in group if g not in cols], "ensemble_models")


def all_models(inp: ModelInputs, model_ids=MODEL_IDS) -> DataFrame:
    """Run the chosen families and stack their pick rows; the ensemble always blends all seven.

    The seven families are stacked once and stored (one row per game and family, a
    slate-sized table), so the ensemble reads those rows instead of scoring every family a second
    time, and its plan starts from the stored rows.
    """
    unknown = [m for m in model_ids if m not in FAMILIES and m != "ensemble"]
    if unknown:
        raise ValueError(f"unknown model ids: {', '.join(unknown)}")
    wanted = [m for m in FAMILIES if m in model_ids or "ensemble" in model_ids]
    stacked = None
    for m in wanted:
        f = FAMILIES[m](inp)
        stacked = f if stacked is None else stacked.unionByName(f, allowMissingColumns=True)
    stacked = stored(stacked)
    out = stacked.where(F.col("model_id").isin([m for m in model_ids if m != "ensemble"]))
    if "ensemble" in model_ids:
        out = out.unionByName(model_ensemble(stacked, group=("game_id",)), allowMissingColumns=True)
    return out

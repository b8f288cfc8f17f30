"""Root-cause analysis of missed picks.

Each missed grade gets the projections of its three stages (stored at prediction time, or rebuilt
from the profiles known before kickoff), the game's play signals and a ranked list of fired rules.
Point-in-time profiles use per-team weekly sums: a target game joins only the at most ~20 earlier
weeks of its own team and season plus the prior season's totals, so no game is ever compared with
every other game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import SimulationConfig
from gridcast.functions.columns import round_to
from gridcast.operators import features as feat

MISS_CAUSES = (
    "pbp_profile_miss",
    "nfelo_adjustment",
    "market_calibration",
    "score_projection_error",
    "low_profile_sample",
    "turnover_variance",
    "single_game_profile_swing",
    "unknown",
)

CAUSE_SCHEMA = "array<struct<label:string,detail:string,weight:double>>"


def missed_grades(grades: DataFrame) -> DataFrame:
    """Grades where a pick was exactly wrong (NULL is no miss), with `miss_types`."""
    spread = F.col("spread_correct").eqNullSafe(False)
    total = F.col("total_correct").eqNullSafe(False)
    return grades.where(spread | total).withColumn(
        "miss_types", F.concat_ws(",", F.when(spread, F.lit("spread")), F.when(total, F.lit("total")))
    )


# ---------------------------------------------------------------------------------------------
# Profiles as known before kickoff.


def _team_week_sums(results: DataFrame) -> DataFrame:
    tg = feat.team_games(results)
    return tg.groupBy("league_id", "season", "week", "team").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("points_for").alias("s_pf"),
        F.sum("points_against").alias("s_pa"),
        F.sum(F.col("points_for") * F.col("points_for")).alias("q_pf"),
        F.sum(F.col("points_against") * F.col("points_against")).alias("q_pa"),
    )


def _sample_std(n: Column, s: Column, q: Column, default: float) -> Column:
    var = (q - s * s / n) / (n - 1)
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).when(n == 1, F.lit(default))


def point_in_time_profiles(results: DataFrame, targets: DataFrame, unknown_std: float = 10.0) -> DataFrame:
    """Both teams' scoring profiles from the prior season plus earlier weeks of the game's season.

    `targets` has `game_id, league_id, season, week, home_team, away_team` and optionally
    `prior_season` (default `season - 1`). An unknown team has 0 games and NULL means.
    """
    sums = _team_week_sums(results)
    t = targets.select(
        "game_id", "league_id", "season", "week", "home_team", "away_team",
        (F.col("prior_season") if "prior_season" in targets.columns else F.col("season") - 1).alias("prior_season"),
    )
    sides = t.select(
        "game_id", "league_id", "season", "week", "prior_season",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team")),
            F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team")),
        )),
    )
    earlier = sums.select(
        "league_id", "team", F.col("season").alias("_s"), F.col("week").alias("_w"), "n", "s_pf", "s_pa", "q_pf", "q_pa"
    )
    cur = sides.join(earlier, (sides.league_id == earlier.league_id) & (sides.team == earlier.team)
                     & (earlier._s == sides.season) & (earlier._w < sides.week)).select(
        "game_id", "side", "n", "s_pf", "s_pa", "q_pf", "q_pa"
    )
    season_tot = sums.groupBy("league_id", "season", "team").agg(
        *[F.sum(c).alias(c) for c in ("n", "s_pf", "s_pa", "q_pf", "q_pa")]
    )
    prior = sides.join(
        season_tot.withColumnRenamed("season", "prior_season"), ["league_id", "prior_season", "team"]
    ).select("game_id", "side", "n", "s_pf", "s_pa", "q_pf", "q_pa")
    agg = cur.unionByName(prior).groupBy("game_id", "side").agg(
        *[F.sum(c).alias(c) for c in ("n", "s_pf", "s_pa", "q_pf", "q_pa")]
    )
    prof = agg.select(
        "game_id", "side",
        F.col("n").alias("games"),
        (F.col("s_pf") / F.col("n")).alias("pf_mean"),
        (F.col("s_pa") / F.col("n")).alias("pa_mean"),
        _sample_std(F.col("n"), F.col("s_pf"), F.col("q_pf"), unknown_std).alias("pf_std"),
        _sample_std(F.col("n"), F.col("s_pa"), F.col("q_pa"), unknown_std).alias("pa_std"),
        F.col("s_pf").alias("pf_sum"),
    )
    out = t.select("game_id")
    for side in ("home", "away"):
        p = prof.where(F.col("side") == side).select(
            "game_id", *[F.col(c).alias(f"{side}_profile_{c}") for c in ("games", "pf_mean", "pa_mean", "pf_std", "pa_std", "pf_sum")]
        )
        out = out.join(p, "game_id", "left")
    return out.withColumns(
        {f"{s}_profile_games": F.coalesce(F.col(f"{s}_profile_games"), F.lit(0)).cast("bigint") for s in ("home", "away")}
    )


def game_signals(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per scheduled game: play count and, per side, turnovers and summed EPA (2 dp)."""
    turnovers = F.coalesce(F.col("interception"), F.lit(0.0)) + F.coalesce(F.col("fumble_lost"), F.lit(0.0))
    by_team = plays.groupBy("game_id", "posteam").agg(
        F.count(F.lit(1)).alias("n"), F.sum(turnovers).alias("to"), F.sum("epa").alias("epa"),
        F.count("epa").alias("n_epa"),
    )
    g = schedule.select("game_id", "home_team", "away_team").join(by_team, "game_id", "left")
    is_home = F.col("posteam") == F.col("home_team")
    is_away = F.col("posteam") == F.col("away_team")
    agg = g.groupBy("game_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("game_play_count"),
        F.sum(F.when(is_home, F.col("to"))).alias("_hto"),
        F.sum(F.when(is_away, F.col("to"))).alias("_ato"),
        F.sum(F.when(is_home, F.col("epa"))).alias("_hepa"),
        F.sum(F.when(is_away, F.col("epa"))).alias("_aepa"),
    )
    has_plays = F.col("game_play_count") > 0
    return agg.select(
        "game_id",
        "game_play_count",
        F.when(has_plays, F.coalesce(F.col("_hto"), F.lit(0.0))).cast("bigint").alias("game_home_turnovers"),
        F.when(has_plays, F.coalesce(F.col("_ato"), F.lit(0.0))).cast("bigint").alias("game_away_turnovers"),
        round_to("_hepa", 2).alias("game_home_epa"),
        round_to("_aepa", 2).alias("game_away_epa"),
    )


def profile_swing(profiles: DataFrame, home_points: Column, away_points: Column) -> DataFrame:
    """Change of each side's PF mean (2 dp means) if this game's points were included."""

    def swing(side: str, x: Column) -> Column:
        n, s = F.col(f"{side}_profile_games"), F.col(f"{side}_profile_pf_sum")
        return F.when(n > 0, round_to((s + x) / (n + 1), 2) - round_to(s / n, 2))

    return profiles.withColumns({"home_pf_swing": swing("home", home_points), "away_pf_swing": swing("away", away_points)})


# ---------------------------------------------------------------------------------------------
# Stages, causes and the report.


def projection_stages(
    misses: DataFrame, profiles: DataFrame, rating_games: DataFrame, snapshot: DataFrame | None,
    cfg: SimulationConfig = SimulationConfig(),
) -> DataFrame:
    """Stage projections per miss: stored if both play-based values exist, else rebuilt.

    A stored later stage that is missing takes the play-based value. Rebuilt stages apply the
    expectation, rating blend and market blend to the point-in-time profiles, with the stored
    blend and home advantage unless they are NULL. Stored profiles are used if either game count
    exists. `stage_source` and `profile_source` say which.
    """
    m = misses.join(profiles, "game_id", "left")
    mean, std = F.lit(cfg.unknown_mean), F.lit(cfg.unknown_std)
    hfa = F.coalesce(F.col("home_field_advantage"), F.lit(cfg.home_field_advantage))

    def c(name: str, default: Column) -> Column:
        return F.coalesce(F.col(name), default)

    m = m.withColumns(
        {
            "pbp_home": (c("home_profile_pf_mean_pit", mean) + c("away_profile_pa_mean_pit", mean)) / 2 + hfa,
            "pbp_away": (c("away_profile_pf_mean_pit", mean) + c("home_profile_pa_mean_pit", mean)) / 2,
        }
    )
    rebuilt = feat.rating_blend(m, rating_games, snapshot, cfg.nfelo_blend, cfg)
    rebuilt = feat.market_blend(rebuilt, "nfelo_home", "nfelo_away", F.coalesce(F.col("market_blend"), F.lit(cfg.market_blend)))
    stored = F.col("pbp_proj_home").isNotNull() & F.col("pbp_proj_away").isNotNull()
    stored_profiles = F.col("home_profile_games").isNotNull() | F.col("away_profile_games").isNotNull()

    def pick(stored_col: Column, rebuilt_col: Column) -> Column:
        return F.when(stored, stored_col).otherwise(round_to(rebuilt_col, 2))

    return rebuilt.withColumns(
        {
            "stage_pbp_home": pick(F.col("pbp_proj_home"), F.col("pbp_home")),
            "stage_pbp_away": pick(F.col("pbp_proj_away"), F.col("pbp_away")),
            "stage_nfelo_home": pick(F.coalesce("nfelo_proj_home", "pbp_proj_home"), F.col("nfelo_home")),
            "stage_nfelo_away": pick(F.coalesce("nfelo_proj_away", "pbp_proj_away"), F.col("nfelo_away")),
            "stage_market_home": pick(F.coalesce("market_proj_home", "pbp_proj_home"), F.col("market_home")),
            "stage_market_away": pick(F.coalesce("market_proj_away", "pbp_proj_away"), F.col("market_away")),
            "stage_source": F.when(stored, "snapshot").otherwise("reconstructed"),
            "profile_source": F.when(stored_profiles, "snapshot").otherwise("reconstructed"),
            "rca_home_games": F.when(stored_profiles, F.col("home_profile_games")).otherwise(F.col("home_profile_games_pit")),
            "rca_away_games": F.when(stored_profiles, F.col("away_profile_games")).otherwise(F.col("away_profile_games_pit")),
            "rca_home_pf_mean": F.when(stored_profiles, F.col("home_profile_pf_mean")).otherwise(round_to("home_profile_pf_mean_pit", 2)),
            "rca_home_pa_mean": F.when(stored_profiles, F.col("home_profile_pa_mean")).otherwise(round_to("home_profile_pa_mean_pit", 2)),
            "rca_away_pf_mean": F.when(stored_profiles, F.col("away_profile_pf_mean")).otherwise(round_to("away_profile_pf_mean_pit", 2)),
            "rca_away_pa_mean": F.when(stored_profiles, F.col("away_profile_pa_mean")).otherwise(round_to("away_profile_pa_mean_pit", 2)),
        }
    )


def _cause(order: int, label: str, fires: Column, weight: Column, detail: Column) -> Column:
    w = round_to(weight, 6)
    return F.when(
        F.coalesce(fires, F.lit(False)),
        F.struct(F.lit(label).alias("label"), detail.alias("detail"), w.alias("weight"), F.lit(order).alias("order")),
    )


def rank_causes(df: DataFrame) -> DataFrame:
    """Fire the cause rules on staged misses and sort them by weight (ties in rule order).

    Needs the stage columns of `projection_stages`, actual scores, `miss_types`, the rca profile
    game counts, game signals and swings. Adds `causes` (label, detail, weight) and `primary_cause`.
    """
    spread_miss = F.col("miss_types").contains("spread")
    total_miss = F.col("miss_types").contains("total")
    ah, aa = F.col("actual_home_score"), F.col("actual_away_score")
    pm = F.col("stage_pbp_home") - F.col("stage_pbp_away")
    nm = F.col("stage_nfelo_home") - F.col("stage_nfelo_away")
    mm = F.col("stage_market_home") - F.col("stage_market_away")
    pt = F.col("stage_pbp_home") + F.col("stage_pbp_away")
    nt = F.col("stage_nfelo_home") + F.col("stage_nfelo_away")
    mt = F.col("stage_market_home") + F.col("stage_market_away")
    final_total = F.coalesce(F.col("proj_home_score") + F.col("proj_away_score"), mt)
    w_pbp = F.abs((ah - aa) - pm)
    w_nfelo_s, w_market_s = F.abs(nm - pm), F.abs(mm - nm)
    w_total = F.abs((ah + aa) - final_total)
    w_nfelo_t, w_market_t = F.abs(nt - pt), F.abs(mt - nt)
    hg, ag = F.col("rca_home_games"), F.col("rca_away_games")
    hto, ato = F.col("game_home_turnovers"), F.col("game_away_turnovers")
    big_to = F.greatest(F.coalesce(hto, F.lit(0)), F.coalesce(ato, F.lit(0)))
    fmt = F.format_string
    causes = F.array(
        _cause(1, "pbp_profile_miss", spread_miss, w_pbp,
               fmt("Play-based margin %.1f vs actual margin %.1f", round_to(pm, 1), ah - aa)),
        _cause(2, "nfelo_adjustment", spread_miss & (round_to(w_nfelo_s, 6) >= 0.5), w_nfelo_s,
               fmt("Rating blend moved the margin from %.1f to %.1f", round_to(pm, 1), round_to(nm, 1))),
        _cause(3, "market_calibration", spread_miss & (round_to(w_market_s, 6) >= 0.5), w_market_s,
               fmt("Market blend moved the margin from %.1f to %.1f", round_to(nm, 1), round_to(mm, 1))),
        _cause(4, "score_projection_error", total_miss, w_total,
               fmt("Projected total %.1f vs actual total %.1f", round_to(final_total, 1), ah + aa)),
        _cause(5, "nfelo_adjustment", total_miss & (round_to(w_nfelo_t, 6) >= 0.5), w_nfelo_t,
               fmt("Rating blend moved the total from %.1f to %.1f", round_to(pt, 1), round_to(nt, 1))),
        _cause(6, "market_calibration", total_miss & (round_to(w_market_t, 6) >= 0.5), w_market_t,
               fmt("Market blend moved the total from %.1f to %.1f", round_to(nt, 1), round_to(mt, 1))),
        _cause(7, "low_profile_sample", (F.coalesce(hg, F.lit(0)) < 4) | (F.coalesce(ag, F.lit(0)) < 4), F.lit(4.0),
               fmt("Profiles rest on %d home and %d away games", F.coalesce(hg, F.lit(0)), F.coalesce(ag, F.lit(0)))),
        _cause(8, "turnover_variance", big_to >= 3, big_to.cast("double"),
               fmt("Turnovers: home %d, away %d", F.coalesce(hto, F.lit(0)), F.coalesce(ato, F.lit(0)))),
        _cause(9, "single_game_profile_swing", round_to(F.abs(F.col("home_pf_swing")), 6) >= 1, F.abs(F.col("home_pf_swing")),
               fmt("This game would move the home points-for mean by %.2f", F.col("home_pf_swing"))),
        _cause(10, "single_game_profile_swing", round_to(F.abs(F.col("away_pf_swing")), 6) >= 1, F.abs(F.col("away_pf_swing")),
               fmt("This game would move the away points-for mean by %.2f", F.col("away_pf_swing"))),
    )
    fired = F.filter(causes, lambda x: x.isNotNull())
    ordered = F.array_sort(
        fired,
        lambda l, r: F.when(l["weight"] > r["weight"], -1)
        .when(l["weight"] < r["weight"], 1)
        .otherwise(l["order"] - r["order"]),
    )
    clean = F.transform(ordered, lambda x: F.struct(x["label"].alias("label"), x["detail"].alias("detail"), x["weight"].alias("weight")))
    return df.withColumn("causes", clean).withColumn(
        "primary_cause", F.coalesce(F.get(F.col("causes"), 0)["label"], F.lit("unknown"))
    )


RCA_COLUMNS = (
    "rca_id", "grade_id", "prediction_id", "game_id", "model_id", "league_id", "season", "week", "game_type",
    "away_abbr", "home_abbr", "miss_types", "spread_pick", "spread_confidence", "total_pick", "total_confidence",
    "stage_source", "stage_pbp_home", "stage_pbp_away", "stage_nfelo_home", "stage_nfelo_away",
    "stage_market_home", "stage_market_away", "proj_home_score", "proj_away_score",
    "actual_home_score", "actual_away_score", "profile_source", "rca_home_games", "rca_away_games",
    "rca_home_pf_mean", "rca_home_pa_mean", "rca_away_pf_mean", "rca_away_pa_mean",
    "game_play_count", "game_home_turnovers", "game_away_turnovers", "game_home_epa", "game_away_epa",
    "home_pf_swing", "away_pf_swing", "primary_cause", "cause_summary", "prediction_run_id",
)


def rca_report(
    grades: DataFrame,
    predictions: DataFrame,
    results: DataFrame,
    plays: DataFrame,
    schedule: DataFrame,
    rating_games: DataFrame,
    snapshot: DataFrame | None,
    rca_run_id: str | Column,
    grading_run_id: str | Column | None = None,
    analyzed_at=None,
    cfg: SimulationConfig = SimulationConfig(),
) -> DataFrame:
    """One root-cause row per missed grade, with its ranked causes as JSON in `cause_summary`."""
    misses = missed_grades(grades)
    stage_cols = [
        "prediction_id", "pbp_proj_home", "pbp_proj_away", "nfelo_proj_home", "nfelo_proj_away",
        "market_proj_home", "market_proj_away", "home_profile_games", "home_profile_pf_mean",
        "home_profile_pa_mean", "away_profile_games", "away_profile_pf_mean", "away_profile_pa_mean",
        "home_field_advantage", "pbp_season",
    ]
    pred = predictions.select(*stage_cols).dropDuplicates(["prediction_id"])
    sched = schedule.select("game_id", "home_team", "away_team")
    m = misses.join(pred, "prediction_id", "left").join(sched, "game_id", "left")
    targets = m.select(
        "game_id", "league_id", "season", "week", "home_team", "away_team",
        F.coalesce(F.col("pbp_season"), F.col("season") - 1).alias("prior_season"),
    ).dropDuplicates(["game_id"])
    pit = point_in_time_profiles(results, targets, cfg.unknown_std)
    pit = profile_swing(pit.join(schedule.select("game_id", "home_score", "away_score"), "game_id", "left"),
                        F.col("home_score"), F.col("away_score")).drop("home_score", "away_score")
    pit = pit.select("game_id", "home_pf_swing", "away_pf_swing",
                     *[F.col(c).alias(f"{c}_pit") for c in pit.columns if c.endswith(("games", "mean", "std"))])
    staged = projection_stages(m, pit, rating_games, snapshot, cfg)
    sig = game_signals(plays.join(m.select("game_id").distinct(), "game_id", "left_semi"),
                       schedule.join(m.select("game_id").distinct(), "game_id", "left_semi"))
    ranked = rank_causes(staged.join(sig, "game_id", "left"))
    rid = rca_run_id if isinstance(rca_run_id, Column) else F.lit(rca_run_id)
    out = ranked.withColumns(
        {
            "rca_id": F.concat_ws(":", rid, F.col("grade_id")),
            "cause_summary": F.to_json("causes"),
            "rca_run_id": rid,
            "grading_run_id": grading_run_id if isinstance(grading_run_id, Column) else F.lit(grading_run_id).cast("string"),
            "analyzed_at": F.current_timestamp() if analyzed_at is None else F.lit(analyzed_at).cast("timestamp"),
        }
    )
    return out.select(*RCA_COLUMNS, "rca_run_id", "grading_run_id", "analyzed_at")


def unanalyzed_misses(grades: DataFrame, rca: DataFrame) -> DataFrame:
    """Grades without a root-cause row: `eligible` if missed, else `skipped_not_miss`."""
    missed_ids = missed_grades(grades).select("grade_id").distinct().withColumn("_miss", F.lit(True))
    return (
        grades.select("grade_id").distinct()
        .join(rca.select("grade_id"), "grade_id", "left_anti")
        .join(missed_ids, "grade_id", "left")
        .select("grade_id", F.when(F.col("_miss"), "eligible").otherwise("skipped_not_miss").alias("label"))
    )


def pick_miss_view(grades: DataFrame, rca: DataFrame) -> DataFrame:
    """Missed grades joined to their root-cause rows on `grade_id`."""
    r = rca.select("grade_id", "rca_id", "primary_cause", "cause_summary", "stage_source", "profile_source",
                   "game_home_turnovers", "game_away_turnovers", "analyzed_at")
    return missed_grades(grades).join(r, "grade_id", "inner")


def explode_causes(rca: DataFrame) -> DataFrame:
    """One row per cause in `cause_summary`; NULL, malformed or non-list text gives no rows."""
    text = F.trim(F.col("cause_summary"))
    parsed = F.when(text.startswith("["), F.from_json(text, CAUSE_SCHEMA))
    return rca.select(
        "rca_id", "grade_id", "game_id", F.posexplode(F.coalesce(parsed, F.array().cast(CAUSE_SCHEMA))).alias("pos", "cause")
    ).where(F.col("cause").isNotNull()).select(
        "rca_id", "grade_id", "game_id", (F.col("pos") + 1).alias("cause_rank"),
        F.col("cause.label").alias("label"), F.col("cause.detail").alias("detail"), F.col("cause.weight").alias("weight"),
    )


def miss_narratives(rca: DataFrame) -> DataFrame:
    """A readable text per missed prediction: headline, projected and actual score, top three causes."""
    parsed = F.when(F.trim(F.col("cause_summary")).startswith("["), F.from_json("cause_summary", CAUSE_SCHEMA))
    top = F.transform(
        F.slice(F.coalesce(parsed, F.array().cast(CAUSE_SCHEMA)), 1, 3),
        lambda c, i: F.format_string("%d. %s (%.2f): %s", i + 1, c["label"], c["weight"], c["detail"]),
    )
    headline = F.format_string(
        "%s @ %s, week %d of %d: missed %s", F.col("away_abbr"), F.col("home_abbr"), F.col("week"), F.col("season"),
        F.regexp_replace("miss_types", ",", " and "),
    )
    score = F.format_string(
        "Projected %s %.1f - %s %.1f; final %s %.0f - %s %.0f",
        F.col("away_abbr"), F.col("proj_away_score"), F.col("home_abbr"), F.col("proj_home_score"),
        F.col("away_abbr"), F.col("actual_away_score"), F.col("home_abbr"), F.col("actual_home_score"),
    )
    body = F.concat_ws("\n", headline, score, F.lit("Top causes:"), F.array_join(top, "\n"))
    return rca.select("rca_id", "grade_id", "game_id", "primary_cause", body.alias("narrative"))

"""End-to-end jobs: ingest odds, predict a week, grade and explain, backfill, backtest and sweep.

Jobs compose the operators into one plan per step and write through `TableStore`. No job loops
over weeks or leagues on the driver: a backtest scores every week of a season in one plan, a blend
sweep repeats each slate row once per blend value in that plan, and grading covers every pending week at once.
The few actions a job takes are small (gates, emptiness checks, counts for reports).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import COUNTED_GAME_TYPES, MODEL_IDS, SimulationConfig
from gridcast.functions.columns import round_to
from gridcast.functions.dedupe import drop_older_copies, file_order, latest_per_key
from gridcast.operators import calendar as cal
from gridcast.operators import features as feat
from gridcast.operators import grading as gr
from gridcast.operators import models as md
from gridcast.operators import odds as od
from gridcast.operators import players as pl
from gridcast.operators import rca as rc
from gridcast.operators.quality import enforce
from gridcast.plans.tables import RUN_TIME, Lake
from gridcast.session import stored
from gridcast.sources import catalog, ingest
from gridcast.sources.sinks import TableStore


class CoverageTooLow(RuntimeError):
    """Feed odds cover fewer scheduled games than the minimum; nothing was written."""


class NothingToPredict(RuntimeError):
    """No plays, target week or lines to predict from."""


class MissingSeason(RuntimeError):
    """A season to load has no plays; nothing was written."""


def load_plays(
    lk: Lake, store: TableStore, seasons: Sequence[int] | None = None, regular_only: bool = False, skip_missing: bool = True
) -> DataFrame:
    """Write the plays of `seasons` (default: every season of the schedule) by season; return them.

    The table `plays_report` says for each of the seasons how many plays were written, or that it was
    skipped because it has none. Without `skip_missing`, a season without plays fails the job first.
    """
    raw = lk.raw("plays")
    wanted = lk.schedule.select(F.col("season").cast("int")).where("season is not null").distinct()
    if seasons is not None:
        wanted = lk.spark.createDataFrame([(s,) for s in seasons], "season int")
    if not skip_missing:
        missing = wanted.join(raw.where(F.col("season_type") != "PRE"), "season", "left_anti").collect()
        if missing:
            raise MissingSeason("no plays for " + ", ".join(str(r["season"]) for r in missing))
    plays = store.overwrite("plays", ingest.load_plays(raw, lk.schedule, seasons, regular_only, RUN_TIME), ["season"])
    counts = plays.groupBy("season").agg(F.count("*").alias("rows"))
    report = wanted.join(counts, "season", "left").select(
        "season", F.coalesce("rows", F.lit(0)).alias("rows"), F.when(F.col("rows") > 0, "written").otherwise("skipped").alias("status")
    )
    store.overwrite("plays_report", report)
    return plays


class StoredTables(Lake):
    """The tables of a store in place of those that were delivered."""

    def __init__(self, lk: Lake, store: TableStore) -> None:
        super().__init__(lk.spark, lk.folder, lk.config)
        self.schedule = self.schedule_all_types = store.read("games")
        self.plays, self.odds, self.store = store.read("play_by_play"), store.read("game_odds"), store

    def raw(self, name: str) -> DataFrame:
        return file_order(self.store.read(name))


def bootstrap_load(lk: Lake, store: TableStore, seasons: Sequence[int] | None = None, strict: bool = True) -> DataFrame:
    """Write all stored tables in order of dependency, describe them in the catalog and check them.

    Returns the rows that each table holds. A second run on the same input leaves the same rows. The checks
    run last, on the stored tables, and are stored as `bootstrap_checks`; with `strict`, a failed blocking
    one then stops the run, and the tables stay.
    """
    from gridcast.plans.checks import bootstrap_checks

    store.overwrite("teams", ingest.ingest_teams(lk.raw("teams"), RUN_TIME))
    lk.schedule = store.overwrite("games", ingest.ingest_schedule(ingest.dated(lk.games_raw), seasons, COUNTED_GAME_TYPES, RUN_TIME))
    rosters = store.overwrite("rosters", ingest.ingest_rosters(ingest.dated(lk.raw("rosters")), seasons, RUN_TIME))
    ingest_closing_odds(lk, store)
    plays = store.overwrite("play_by_play", ingest.load_plays(ingest.dated(lk.raw("plays")), lk.schedule, seasons, False, RUN_TIME), ["season"])
    store.overwrite("players", pl.player_dimension(file_order(rosters)))
    store.overwrite("player_roles", pl.player_roles(plays, few_repeats=True), ["season"])
    tables = ("teams", "games", "rosters", "game_odds", "odds_lines", "game_odds_latest", "odds_ingest_gaps", "play_by_play", "players", "player_roles")

    _describe(lk, store, tables)
    checks = store.overwrite("bootstrap_checks", bootstrap_checks(StoredTables(lk, store)))
    if strict:
        enforce(checks)
    counts = [store.read(t).agg(F.lit(t).alias("table_name"), F.count("*").alias("rows")) for t in tables]
    return reduce(DataFrame.unionByName, counts)


def _describe(lk: Lake, store: TableStore, tables: Sequence[str]) -> None:
    """Make the tables known to the catalog, with the delivered descriptions; store which of these applied."""
    database = "gridcast_" + hashlib.sha256(store.root.encode()).hexdigest()[:12]
    catalog.register_tables(store, tables, database)
    report = catalog.apply_comments(lk.spark, lk.raw("column_notes"), database, {"plays": "play_by_play"})
    store.overwrite("comment_report", report)


def running_season(schedule: DataFrame) -> int:
    """The latest season from 1999 to 2030 that has a game with both scores."""
    scored = schedule.where(F.col("season").between(*cal.SEASON_RANGE) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    season = scored.agg(F.max("season")).first()[0]
    if season is None:
        raise MissingSeason("no season has a scored game")
    return season


def _refresh_plays(store: TableStore, incoming: DataFrame, season: int) -> None:
    """Replace one season of the stored plays and of the players' roles in them.

    Other seasons are only looked through for games that the season's delivery also holds. Where there
    are such, the later delivery of each play stays, and those seasons are written again as well.
    """
    incoming = stored(incoming)
    others = store.read("play_by_play").where(F.col("season") != season)
    shared = others.join(incoming.select("game_id").distinct(), "game_id", "left_semi").select("season").distinct()
    touched = [r["season"] for r in shared.collect()]
    if touched:
        both = others.where(F.col("season").isin(touched)).unionByName(incoming, allowMissingColumns=True)
        incoming = stored(drop_older_copies(both, ["game_id", "play_id"], ingest.DELIVERY))
    for part in [season, *touched]:
        rows = incoming.where(F.col("season") == part)
        store.overwrite_season("play_by_play", part, rows)
        store.overwrite_season("player_roles", part, pl.player_roles(rows, few_repeats=True))


def weekly_refresh(lk: Lake, store: TableStore, season: int | None = None, strict: bool = True) -> DataFrame:
    """Take a season's newest delivery into the stored tables and check them; rows of earlier seasons and of all.

    `season` defaults to the running one. Other seasons stay as they are, but for a game or roster row that
    was delivered again under another season: its latest delivery stays. A table that is missing is first
    filled with the earlier seasons. Only feed odds are kept for the one season alone. The checks run last,
    for every league, and are stored as `weekly_checks`; with `strict`, a failed blocking one then stops the run.
    """
    from gridcast.plans.checks import weekly_checks

    season = running_season(lk.schedule) if season is None else season
    now, earlier = F.col("season") == season, F.col("season") < season
    sources = {
        "games": (ingest.dated(lk.games_raw), lambda rows: ingest.ingest_schedule(rows, ingested_at=RUN_TIME), ["game_id"]),
        "rosters": (ingest.dated(lk.raw("rosters")), lambda rows: ingest.ingest_rosters(rows, ingested_at=RUN_TIME), ["season", "gsis_id", "week", "team"]),
        "ratings": (ingest.drop_file_order(lk.ratings), lambda rows: rows, None),
        "rating_games": (lk.rating_games, lambda rows: rows, None),
    }
    for name, (delivered, ingested, keys) in sources.items():
        held = store.read(name)
        if held is None:
            held = store.overwrite(name, ingested(delivered.where(earlier)))
        rows = held.where(~now).unionByName(ingested(delivered.where(now)), allowMissingColumns=True)
        store.overwrite(name, latest_per_key(rows, keys, ingest.DELIVERY) if keys else rows)

    plays = ingest.dated(lk.raw("plays"))
    if not store.exists("play_by_play"):
        store.overwrite("play_by_play", ingest.load_plays(plays.where(earlier), lk.schedule, ingested_at=RUN_TIME), ["season"])
    if not store.exists("player_roles"):
        store.overwrite("player_roles", pl.player_roles(store.read("play_by_play"), few_repeats=True), ["season"])
    _refresh_plays(store, ingest.load_plays(plays.where(now), lk.schedule, ingested_at=RUN_TIME), season)
    rosters = store.read("rosters")
    store.overwrite("players", pl.player_dimension(file_order(rosters)))
    store.overwrite("feed_odds", lk.feed_odds.where(now))

    tables = ("games", "rosters", "play_by_play", "ratings", "rating_games", "players", "player_roles", "feed_odds")
    _describe(lk, store, tables)
    current = StoredTables(lk, store)
    current.feed_odds = store.read("feed_odds")
    checks = store.overwrite("weekly_checks", weekly_checks(current))
    if strict:
        enforce(checks)
    known = rosters.where(earlier).agg(F.countDistinct("gsis_id")).first()[0]
    before = {"players": F.lit(known), "feed_odds": F.lit(0)}
    counts = [
        store.read(t).agg(F.lit(t).alias("table_name"), before.get(t, F.count_if(earlier)).cast("bigint").alias("rows_before"), F.count("*").alias("rows_after"))
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def ingest_closing_odds(lk: Lake, store: TableStore) -> DataFrame:
    """Write the closing-odds table, its long lines, a latest copy and the gap table; return odds.

    Stored odds of games that have no closing odds, such as those of the betting feed, stay.
    """
    odds = store.upsert("game_odds", lk.odds, ["game_id"], ["ingested_at"])
    store.upsert("odds_lines", od.odds_lines(lk.odds), ["game_id", "market", "side"], ["price"])
    store.overwrite("game_odds_latest", odds)
    store.overwrite("odds_ingest_gaps", od.odds_gaps(lk.schedule))
    return odds


def ingest_feed_odds(
    lk: Lake, store: TableStore, weeks: DataFrame, preferred: str = "draftkings", minimum: float = 0.9
) -> DataFrame:
    """Upsert feed odds of the target `(league_id, season, week)` rows, gated on coverage.

    Returns the feed rows of scheduled games of those weeks. If any target week covers fewer games
    than `minimum`, the job raises before writing anything. Gaps that odds now cover are removed.
    """
    sched = lk.schedule.join(weeks, ["league_id", "season", "week"], "left_semi")
    rows = lk.feed_odds.join(sched.select("game_id"), "game_id", "left_semi")
    gate = od.coverage_gate(sched, rows, minimum).collect()
    failing = [r for r in gate if not r["passed"]]
    if failing:
        raise CoverageTooLow(
            "feed coverage below minimum for " + ", ".join(f"{r['league_id']}/{r['season']}/{r['week']}: {r['rate']}" for r in failing)
        )
    order = ["fetched_at"]
    odds = store.upsert("game_odds", rows.drop("kickoff_et"), ["game_id"], order)
    store.upsert("game_odds_latest", rows.drop("kickoff_et"), ["game_id"], order)
    lines = od.odds_lines(rows.withColumn("game_type", F.lit("REG")))
    store.upsert("odds_lines", lines, ["game_id", "market", "side"], [F.col("price")])
    gaps = od.feed_gaps(sched, rows, weeks).unionByName(od.unmapped_team_gaps(lk.feed, lk.name_map))
    existing_gaps = store.read("odds_ingest_gaps")
    if existing_gaps is not None:
        existing_gaps = existing_gaps.join(rows.select("game_id"), "game_id", "left_anti")
    merged = gaps if existing_gaps is None else existing_gaps.join(gaps.select("game_id"), "game_id", "left_anti").unionByName(
        gaps, allowMissingColumns=True
    )
    store.overwrite("odds_ingest_gaps", merged)
    return odds.join(sched.select("game_id"), "game_id", "left_semi")


def pooled_profiles(lk: Lake, pairs: DataFrame) -> DataFrame:
    """Profiles over the prior and current season of each league, labelled with the current season.

    A game with plays in the current season counts only with those plays; other prior-season
    games count as they are. Built from per-game-and-season results, so the plays are not read
    again.
    """
    r = lk.season_results.join(pairs, "league_id")
    current = r.where(F.col("season") == F.col("current_season"))
    prior = r.where(F.col("season") == F.col("prior_season")).join(
        current.select("league_id", "game_id"), ["league_id", "game_id"], "left_anti"
    )
    combined = current.unionByName(prior).drop("prior_season")
    results = feat.roll_up_results(combined.drop("current_season")).join(
        pairs.select("league_id", "current_season"), "league_id"
    )
    return feat.scoring_profiles(results.withColumn("season", F.col("current_season")))


def predict_week(
    lk: Lake,
    store: TableStore,
    prediction_run_id: str,
    predicted_at: str,
    model_ids: Sequence[str] = ("monte_carlo",),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Predict each league's target week (default: its next week) and append to the prediction log.

    Profiles pool the prior and the current season's plays known so far. Lines are the schedule's
    closing lines. Raises when there is nothing to predict.
    """
    targets = targets if targets is not None else cal.upcoming_weeks(lk.schedule)
    if targets.isEmpty():
        raise NothingToPredict("no upcoming week with unplayed games")
    slate = cal.week_slate(lk.odds, lk.schedule, targets)
    if slate.isEmpty():
        raise NothingToPredict("no lines for the target weeks")
    pairs = targets.select("league_id", (F.col("season") - 1).alias("prior_season"), F.col("season").alias("current_season")).distinct()
    profiles = pooled_profiles(lk, pairs)
    inp = lk.model_inputs(slate.withColumn("profile_season", F.col("season")))
    inp.profiles = profiles
    inp.epa = lk.epa
    picks = md.all_models(inp, model_ids) if tuple(model_ids) != ("monte_carlo",) else md.model_monte_carlo(inp)
    log = gr.prediction_log(picks, prediction_run_id, predicted_at, F.col("season") - 1, lk.config.simulation)
    store.append("game_predictions", log)
    return store.read("game_predictions").where(F.col("prediction_run_id") == prediction_run_id)


def _explain(lk: Lake, grades: DataFrame, predictions: DataFrame, rca_run_id: str, grading_run_id: Column | str) -> DataFrame:
    snap = feat.ratings_snapshot(lk.ratings, grades.select("league_id", "season", "week").distinct())
    return rc.rca_report(grades, predictions, lk.results, lk.plays, lk.schedule, lk.rating_games, snap,
                         rca_run_id, grading_run_id)


def grade_week(
    lk: Lake,
    store: TableStore,
    predictions: DataFrame,
    grading_run_id: str,
    graded_at,
    model_id: str | None = "monte_carlo",
) -> DataFrame:
    """Grade the latest run of each league's latest fully scored week, once; then explain its misses.

    A blank or None `model_id` grades every model of the run. Already graded predictions are
    skipped, so a second call appends nothing.
    """
    weeks = cal.latest_graded_weeks(lk.schedule)
    p = predictions.join(weeks, ["league_id", "season", "week"], "left_semi")
    runs = gr.latest_run(p, model_id or "monte_carlo")
    p = p.join(runs, ["league_id", "season", "week", "prediction_run_id"], "left_semi")
    if model_id:
        p = p.where(gr.model_of() == model_id)
    done = store.read("prediction_grades")
    if done is not None:
        p = gr.ungraded_predictions(p, done)
    new = gr.stamp_grades(gr.grade_predictions(p, lk.schedule), grading_run_id, graded_at)
    store.append("prediction_grades", new)
    graded = store.read("prediction_grades")
    mine = graded.where(F.col("grading_run_id") == grading_run_id) if graded is not None else new.limit(0)
    store.append("prediction_rca", _explain(lk, mine, predictions, f"rca-{grading_run_id}", grading_run_id))
    return mine


def backfill_grades(
    lk: Lake, store: TableStore, predictions: DataFrame, grading_run_id: str, graded_at, model_id: str | None = None
) -> DataFrame:
    """Grade every ungraded prediction of a scored game, then explain every unanalyzed miss."""
    p = predictions if not model_id else predictions.where(gr.model_of() == model_id)
    done = store.read("prediction_grades")
    if done is not None:
        p = gr.ungraded_predictions(p, done)
    store.append("prediction_grades", gr.stamp_grades(gr.grade_predictions(p, lk.schedule), grading_run_id, graded_at))
    grades = store.read("prediction_grades")
    if grades is None:
        return lk.spark.createDataFrame([], "grade_id string")
    analyzed = store.read("prediction_rca")
    pending = rc.missed_grades(grades)
    if analyzed is not None:
        pending = pending.join(analyzed.select("grade_id"), "grade_id", "left_anti")
    store.append("prediction_rca", _explain(lk, pending.drop("miss_types"), predictions, f"rca-{grading_run_id}", F.col("grading_run_id")))
    return grades.where(F.col("grading_run_id") == grading_run_id)


def backtest_picks(
    lk: Lake, seasons: DataFrame, start_week: int = 1, end_week: int = 18, blends: Sequence[float] | None = None
) -> DataFrame:
    """Monte Carlo picks for every REG week with odds of the chosen `(league_id, season)` rows.

    Profiles are fixed to the prior season. With `blends`, every game is scored once per rating
    blend value in the same plan (each slate row is repeated once per value by a generator).
    """
    weeks = cal.weeks_with_odds(lk.schedule, lk.odds, start_week, end_week).join(seasons, ["league_id", "season"], "left_semi")
    slate = cal.week_slate(lk.odds, lk.schedule, weeks, include_completed=True)
    slate = slate.withColumn("profile_season", F.col("season") - 1)
    keys = ("game_id",)
    blend = None
    if blends:
        slate = slate.withColumn("nfelo_blend", F.explode(F.array(*[F.lit(float(b)) for b in blends])))
        keys = ("game_id", "nfelo_blend")
        blend = F.col("nfelo_blend")
    inp = lk.model_inputs(slate)
    picks = md.model_monte_carlo(inp, blend, keys)
    run = F.concat_ws("-", F.lit("backtest"), F.col("season").cast("string"), F.lpad(F.col("week").cast("string"), 2, "0"))
    if blends:
        run = F.concat_ws("-", run, F.format_number(F.col("nfelo_blend"), 2))
    return picks.withColumn("_run", run)


def backtest_season(
    lk: Lake, store: TableStore, seasons: DataFrame, predicted_at: str, start_week: int = 1, end_week: int = 18
) -> DataFrame:
    """Replay finished seasons week by week in one plan; log predictions and grades; return metrics.

    Metrics are per league, season and week, plus a season row (week NULL) from a rollup.
    """
    picks = backtest_picks(lk, seasons, start_week, end_week)
    log = gr.prediction_log(picks, "backtest", predicted_at, F.col("season") - 1, lk.config.simulation)
    log = log.withColumns(
        {"prediction_run_id": F.col("_run"), "prediction_id": F.concat_ws(":", F.col("_run"), F.col("model_id"), F.col("game_id"))}
    ).drop("_run")
    store.append("game_predictions", log)
    logged = store.read("game_predictions").where(F.col("prediction_run_id").startswith("backtest-"))
    logged = logged.join(seasons, ["league_id", "season"], "left_semi")
    grades = gr.grade_predictions(logged, lk.schedule)
    store.append("prediction_grades", gr.stamp_grades(grades, "backtest", predicted_at))
    return backtest_metrics(store.read("prediction_grades").join(seasons, ["league_id", "season"], "left_semi"))


def backtest_metrics(grades: DataFrame) -> DataFrame:
    agg = grades.rollup("league_id", "season", "week").agg(
        F.count(F.lit(1)).alias("games"),
        F.try_divide(F.count_if("spread_correct"), F.count("spread_correct")).alias("spread_accuracy"),
        F.try_divide(F.count_if("total_correct"), F.count("total_correct")).alias("total_accuracy"),
        F.avg(F.abs("total_error")).alias("total_mae"),
        F.grouping("season").alias("_gs"),
    )
    return agg.where(F.col("_gs") == 0).drop("_gs")


def blend_sweep(
    lk: Lake, store: TableStore, seasons: DataFrame, predicted_at: str, blends: Sequence[float] = (0.30, 0.40)
) -> DataFrame:
    """Clear the seasons' predictions, rerun the backtest once per blend value and compare them.

    All blend values are scored in one plan. Per blend: games, spread and total accuracy in percent
    without pushes (1 dp) and total MAE (2 dp), on the latest grade per game.
    """
    for table in ("game_predictions", "prediction_grades"):
        current = store.read(table)
        if current is not None:
            kept = current.join(seasons, ["league_id", "season"], "left_anti")
            store.overwrite(table, kept)
    picks = backtest_picks(lk, seasons, blends=blends)
    log = gr.prediction_log(picks, "sweep", predicted_at, F.col("season") - 1, lk.config.simulation).withColumns(
        {"prediction_run_id": F.col("_run"), "prediction_id": F.concat_ws(":", F.col("_run"), F.col("model_id"), F.col("game_id"))}
    ).drop("_run")
    store.append("game_predictions", log)
    logged = store.read("game_predictions").join(seasons, ["league_id", "season"], "left_semi")
    grades = gr.grade_predictions(logged, lk.schedule, carry=("nfelo_blend",))
    store.append("prediction_grades", gr.stamp_grades(grades, "sweep", predicted_at))
    g = store.read("prediction_grades").join(seasons, ["league_id", "season"], "left_semi")
    latest = latest_per_key(g, ["game_id", "nfelo_blend"], [F.col("graded_at"), F.col("grade_id")])
    return latest.groupBy("nfelo_blend").agg(
        F.count(F.lit(1)).alias("games"),
        round_to(F.lit(100.0) * F.try_divide(F.count_if("spread_correct"), F.count("spread_correct")), 1).alias("spread_accuracy_pct"),
        round_to(F.lit(100.0) * F.try_divide(F.count_if("total_correct"), F.count("total_correct")), 1).alias("total_accuracy_pct"),
        round_to(F.avg(F.abs("total_error")), 2).alias("total_mae"),
    ).orderBy("nfelo_blend")


def finished_seasons(lk: Lake) -> DataFrame:
    """Per league, the season before its current one (a finished season)."""
    return cal.current_season(lk.schedule).select("league_id", (F.col("season") - 1).alias("season"))


def multi_league_weekly_run(
    lk: Lake, store: TableStore, run_id: str, run_time: str, model_ids: Sequence[str] = MODEL_IDS, minimum: float = 0.9
) -> DataFrame:
    """For all leagues at once: validate, ingest feed odds, predict, grade and explain.

    Leagues whose blocking weekly checks fail are left out of the later steps (one bad league does
    not stop the others); feed odds are upserted, over the closing odds, only for next weeks whose
    coverage passes. Returns one row per league and step with the rows produced, and a row
    `left_out` or `uncovered_games` for each league that was left out or got no feed odds.
    """
    from gridcast.plans.checks import weekly_checks

    checks = store.overwrite("weekly_checks", weekly_checks(lk))
    blocked = checks.where(F.col("blocking") & ~F.col("passed") & (F.col("name") != "next_week_coverage"))
    ok = lk.schedule.select("league_id").distinct().join(blocked.select("league_id"), "league_id", "left_anti")
    nxt = cal.upcoming_weeks(lk.schedule).join(ok, "league_id", "left_semi")
    gate = od.coverage_gate(lk.schedule.join(nxt, ["league_id", "season", "week"], "left_semi"), lk.feed_odds, minimum)
    covered = gate.where("passed").select("league_id", "season", "week")
    ingest_closing_odds(lk, store)
    fed = ingest_feed_odds(lk, store, covered, minimum=minimum) if not covered.isEmpty() else None
    predicted = predict_week(lk, store, run_id, run_time, model_ids, nxt) if not nxt.isEmpty() else None
    graded = grade_week(lk, store, store.read("game_predictions").unionByName(lk.pick_log, allowMissingColumns=True),
                        f"grade-{run_id}", run_time, None)
    rca = store.read("prediction_rca")

    def count(df: DataFrame | None, step: str) -> DataFrame:
        if df is None:
            return lk.spark.createDataFrame([], "league_id bigint, step string, rows bigint")
        return df.groupBy("league_id").agg(F.count(F.lit(1)).alias("rows")).select("league_id", F.lit(step).alias("step"), "rows")

    steps = [
        checks.where(~F.col("passed")).groupBy("league_id").agg(F.count(F.lit(1)).alias("rows")).select(
            "league_id", F.lit("failed_checks").alias("step"), "rows"),
        count(blocked, "left_out"),
        gate.where(~F.col("passed")).select("league_id", F.lit("uncovered_games").alias("step"), F.col("unmatched").cast("bigint").alias("rows")),
        count(fed, "feed_odds"),
        count(predicted, "predictions"),
        count(graded, "grades"),
        count(rca.where(F.col("grading_run_id") == f"grade-{run_id}") if rca is not None else None, "root_causes"),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out

"""Standard runs: each function reads a folder of landing tables and returns one result DataFrame.

These are the entry points a scheduler or a notebook calls with `(spark, folder)`. Parameters that
a weekly job would pass (season, week, as-of time) take the values the data implies: each league's
current season, its upcoming or latest scored week, or a fixed as-of time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import COUNTED_GAME_TYPES
from gridcast.operators import calendar as cal
from gridcast.operators import evaluation as ev
from gridcast.operators import features as feat
from gridcast.operators import grading as gr
from gridcast.operators import board, layers, outlook, tuning
from gridcast.operators import models as md
from gridcast.operators import odds as od
from gridcast.operators import players as pl
from gridcast.operators import rca as rc
from gridcast.operators import reports as rp
from gridcast.operators.quality import enforce
from gridcast.plans import checks as ck
from gridcast.plans import jobs
from gridcast.plans.tables import RUN_TIME, Lake
from gridcast.session import checkpoint_dir
from gridcast.sources.sinks import TableStore
from gridcast.sources import ingest

# As-of time of the calendar runs: a Wednesday late in the 2026 season.
AS_OF = datetime(2026, 11, 25, 13, 0, tzinfo=timezone.utc)


def lake(spark: SparkSession, folder: str) -> Lake:
    """The tables of a folder as they are now: every run reads what has been delivered since the last."""
    return Lake(spark, folder)


def written(spark: SparkSession, table: str, rows: DataFrame, partition_by=()) -> DataFrame:
    """`rows` written as a stored table, and read back from it."""
    return new_store(spark, table).overwrite(table, rows, partition_by)


# --- ingest ------------------------------------------------------------------------------------


def ingest_schedule(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["game_id", "league_id", "season", "game_type", "week", "gameday", "away_team", "home_team",
            "away_score", "home_score", "spread_line", "total_line", "away_moneyline", "home_moneyline",
            "div_game", "roof", "temp", "wind", "ingested_at", "_source_file"]
    return written(spark, "schedule", lake(spark, folder).schedule).select(*cols)


def ingest_teams(spark: SparkSession, folder: str) -> DataFrame:
    t = ingest.ingest_teams(lake(spark, folder).raw("teams"), RUN_TIME)
    return written(spark, "teams", t).select("season", "team", "league_id", "team_id", "full", "location", "nickname", "ingested_at", "_source_file")


def ingest_rosters(spark: SparkSession, folder: str) -> DataFrame:
    r = ingest.ingest_rosters(lake(spark, folder).raw("rosters"), None, RUN_TIME)
    return written(spark, "rosters", r).select("season", "gsis_id", "week", "team", "league_id", "position", "jersey_number", "status",
                    "full_name", "ingested_at", "_source_file")


def load_plays(
    spark: SparkSession, folder: str, seasons: Sequence[int] | None = None, regular_only: bool = False, skip_missing: bool = True
) -> DataFrame:
    """Plays of the chosen seasons, written by season beside a report of written and skipped seasons."""
    return jobs.load_plays(lake(spark, folder), new_store(spark, "plays"), seasons, regular_only, skip_missing).select(
        "game_id", "play_id", "league_id", "season", "week", "season_type", "game_type", "posteam", "defteam",
        "play_type", "epa", "total_home_score", "total_away_score", "interception", "fumble_lost",
        "ingested_at", "_source_file",
    )


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, "ratings", ingest.ingest_ratings(lake(spark, folder).raw("rating_weeks")))


def ingest_rating_games(spark: SparkSession, folder: str) -> DataFrame:
    """Rating game lines of each league's current season."""
    lk = lake(spark, folder)
    rg = ingest.ingest_rating_games(lk.raw("rating_games"), None)
    current = rg.join(cal.current_season(lk.schedule), ["league_id", "season"], "left_semi")
    return written(spark, "rating_games", current).select(
        "game_id", "league_id", "season", *ingest.RATING_GAME_MEASURES
    )


# --- calendar ----------------------------------------------------------------------------------


def next_week(spark: SparkSession, folder: str) -> DataFrame:
    return cal.next_week(lake(spark, folder).schedule)


def latest_completed_week(spark: SparkSession, folder: str) -> DataFrame:
    return cal.latest_completed_week(lake(spark, folder).schedule)


def elapsed_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return cal.elapsed_weeks(lake(spark, folder).schedule, AS_OF)


def plays_for_elapsed_weeks(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return cal.plays_for_elapsed_weeks(lk.plays, lk.schedule, AS_OF).select("game_id", "play_id", "league_id", "season", "week")


def loaded_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return cal.loaded_weeks(lake(spark, folder).raw("plays"))


def weeks_with_odds(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return cal.weeks_with_odds(lk.schedule, lk.odds)


def week_slate(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).slate.select(
        "game_id", "league_id", "season", "week", "home_team", "away_team", "away_spread", "home_spread", "total_line"
    )


def _season_pairs(lk: Lake) -> DataFrame:
    return cal.current_season(lk.schedule).select(
        "league_id", (F.col("season") - 1).alias("prior_season"), F.col("season").alias("current_season")
    )


def combine_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each league's prior and current season of plays, the current season winning per game."""
    lk = lake(spark, folder)
    return cal.combine_seasons_for(lk.plays, _season_pairs(lk)).select("game_id", "play_id", "season", "week")


def training_window(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return cal.training_window(lk.plays, cal.training_targets(lk.schedule)).select(
        "target_game_id", "game_id", "play_id", "season", "week"
    )


# --- odds --------------------------------------------------------------------------------------


def ingest_closing_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Closing odds of all games, written with their long lines, a latest copy and the gaps."""
    return jobs.ingest_closing_odds(lake(spark, folder), new_store(spark, "odds")).select(*od.ODDS_TABLE_COLUMNS)


def odds_lines(spark: SparkSession, folder: str) -> DataFrame:
    return od.odds_lines(lake(spark, folder).odds)


def odds_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return od.odds_gaps(lake(spark, folder).schedule)


def odds_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return od.odds_match_rate(lk.schedule, lk.odds)


def map_team_names(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return od.map_team_names(lk.feed, lk.name_map)


def kickoff_local_time(spark: SparkSession, folder: str) -> DataFrame:
    return od.kickoff_local_time(lake(spark, folder).feed)


def match_feed_games(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).matched_feed.select("id", "fetched_at", "league_id", "away_team", "home_team", "game_id", "gameday")


def select_bookmaker(spark: SparkSession, folder: str) -> DataFrame:
    return od.select_bookmaker(lake(spark, folder).feed)


def flatten_feed_odds(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).feed_odds.select(*od.FEED_ODDS_COLUMNS)


def _feed_gaps(lk: Lake) -> DataFrame:
    return od.feed_gaps(lk.schedule, lk.feed_odds, od.feed_weeks(lk.matched_feed, lk.schedule))


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_gaps(lake(spark, folder))


def unmapped_team_gaps(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return od.unmapped_team_gaps(lk.feed, lk.name_map).drop("game_type", "gameday")


def coverage_gate(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return od.coverage_gate(lk.schedule, lk.feed_odds)


def prepare_lines(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    all_books = od.flatten_feed_odds(lk.matched_feed, lk.schedule, all_books=True)
    return od.prepare_lines(all_books).select(
        "game_id", "bookmaker", "home_abbr", "away_abbr", "away_spread", "home_spread", "total_line"
    )


def mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return od.mapping_audit(lk.feed, lk.name_map, lk.schedule, lk.matched_feed)


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return od.gap_summary(
        od.odds_gaps(lk.schedule), _feed_gaps(lk), od.unmapped_team_gaps(lk.feed, lk.name_map)
    )


# --- players -----------------------------------------------------------------------------------


def player_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return pl.player_dimension(lake(spark, folder).raw("rosters"))


def player_roles(spark: SparkSession, folder: str) -> DataFrame:
    return pl.player_roles(lake(spark, folder).plays).select(
        "game_id", "play_id", "player_id", "role", "player_name", "season", "week", "game_type"
    )


# --- features ----------------------------------------------------------------------------------


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).results


def scoring_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).profiles


def shrunk_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return feat.shrunk_profiles(lake(spark, folder).profiles)


def epa_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).epa


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).elo


def ratings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots for every week 0-22 of each rated season and of the season after the last one."""
    lk = lake(spark, folder)
    r = lk.ratings
    seasons = r.groupBy("league_id").agg(F.min("season").alias("lo"), (F.max("season") + 1).alias("hi"))
    targets = seasons.select("league_id", F.explode(F.sequence("lo", "hi")).alias("season")).select(
        "league_id", "season", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(22).cast("bigint"))).alias("week")
    )
    return feat.ratings_snapshot(r, targets)


def matchup_expectation(spark: SparkSession, folder: str) -> DataFrame:
    m = lake(spark, folder).model_inputs().matchup()
    return m.select(
        "game_id", F.col("pbp_home").alias("proj_home"), F.col("pbp_away").alias("proj_away"),
        "home_std", "away_std", "home_profile_games", "away_profile_games",
    )


def rating_blend(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    inp = lk.model_inputs()
    b = feat.rating_blend(inp.matchup(), lk.rating_games, inp.snapshot, lk.config.simulation.nfelo_blend)
    return b.select("game_id", F.col("nfelo_home").alias("nfelo_proj_home"), F.col("nfelo_away").alias("nfelo_proj_away"))


def market_blend(spark: SparkSession, folder: str) -> DataFrame:
    s = md.monte_carlo_stages(lake(spark, folder).model_inputs())
    return s.select("game_id", F.col("market_home").alias("market_proj_home"), F.col("market_away").alias("market_proj_away"))


def situational_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).situational


def line_training_set(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return feat.line_training_set(lk.results, lk.odds).select("game_id", "market", "features", "label")


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    return lake(spark, folder).weights


# --- models ------------------------------------------------------------------------------------

PROB_OUT = ["game_id", "proj_home_score", "proj_away_score", "home_cover_pct", "away_cover_pct", "over_pct", "under_pct"]
PICK_OUT = PROB_OUT + ["spread_side", "total_pick"]


def sampled_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    staged = md.monte_carlo_stages(lk.model_inputs())
    p = md.sampled_probabilities(staged, "market_home", "market_away", "home_std", "away_std", lk.config.simulation)
    return p.select(
        "game_id", F.col("market_home").alias("proj_home_score"), F.col("market_away").alias("proj_away_score"),
        *md.PROBABILITY_COLUMNS,
    )


def normal_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_normal(lake(spark, folder).model_inputs()).select("game_id", *md.PROBABILITY_COLUMNS)


def pick_sides(spark: SparkSession, folder: str) -> DataFrame:
    return md.pick_sides(lake(spark, folder).pick_log).select(
        "prediction_id", "spread_side", "spread_pick", "spread_confidence", "total_pick", "total_confidence"
    )


def model_poisson(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_poisson(lake(spark, folder).model_inputs()).select(*PICK_OUT)


def model_elo(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_elo(lake(spark, folder).model_inputs()).select(*PICK_OUT, "elo_proj_margin")


def model_epa_margin(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_epa_margin(lake(spark, folder).model_inputs()).select(*PICK_OUT, "epa_proj_margin")


def model_line_relative(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_line_relative(lake(spark, folder).model_inputs()).select(*PICK_OUT)


def model_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_shrinkage(lake(spark, folder).model_inputs()).select(*PICK_OUT, "shrinkage_prior_games")


def model_situational(spark: SparkSession, folder: str) -> DataFrame:
    return md.model_situational(lake(spark, folder).model_inputs()).select(*PICK_OUT, "situational_total_adj")


def model_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble of each logged run: newest row per game and model within the run, then the blend."""
    log = lake(spark, folder).pick_log.withColumn("model_id", gr.model_of())
    newest = feat_latest_in_run(log)
    return md.model_ensemble(newest).select(*PICK_OUT, "prediction_run_id", "ensemble_models")


def feat_latest_in_run(log: DataFrame) -> DataFrame:
    from gridcast.functions.dedupe import latest_per_key

    return latest_per_key(
        log, ["prediction_run_id", "game_id", "model_id"],
        [gr.predicted_instant(), F.col("ingested_at"), F.col("prediction_id")],
    )


def all_models(spark: SparkSession, folder: str) -> DataFrame:
    return md.all_models(lake(spark, folder).model_inputs())


# --- grading -----------------------------------------------------------------------------------


def settle_markets(spark: SparkSession, folder: str) -> DataFrame:
    return gr.settle_markets(lake(spark, folder).schedule)


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return gr.latest_run(lake(spark, folder).pick_log)


def latest_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return gr.latest_per_game(lake(spark, folder).pick_log).select("game_id", "model_id", "prediction_id", "predicted_at")


def grades(lk: Lake) -> DataFrame:
    return gr.grade_predictions(lk.pick_log, lk.schedule)


def grade_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """All logged predictions of scored games, graded and appended to a grade log."""
    store, graded = new_store(spark, "grades"), grades(lake(spark, folder))
    log = gr.stamp_grades(graded, "grade-all", RUN_TIME)
    store.append("prediction_grades", log)
    return store.read("prediction_grades", log.schema).select(
        "grade_id", "prediction_id", "game_id", "model_id", "season", "week", "actual_winner", "actual_spread_result",
        "actual_total_result", "spread_correct", "total_correct", "spread_push", "total_push", "away_score_error",
        "home_score_error", "total_error",
    )


def ungraded_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of scored games not in a grade log that holds the 2025 season's grades."""
    lk = lake(spark, folder)
    log = gr.grade_predictions(lk.pick_log.where(F.col("season") == 2025), lk.schedule)
    scored = gr.scored_games(lk.schedule).select("game_id")
    p = lk.pick_log.join(scored, "game_id", "left_semi")
    return gr.ungraded_predictions(p, log).select("prediction_id").distinct()


def accuracy_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gr.accuracy_summary(grades(lake(spark, folder)))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gr.run_summary(lake(spark, folder).pick_log)


# --- curated layers ----------------------------------------------------------------------------


def _curated_sources(lk: Lake) -> dict[str, tuple]:
    """What each cleaned table is made from, how, and the rules for its rows."""
    return {
        "silver_games": (lk.games_raw, layers.silver_games, layers.game_rules(), layers.game_warnings()),
        "silver_game_odds": (lk.odds, layers.silver_game_odds, layers.odds_rules(), layers.odds_warnings()),
        "silver_players": (lk.raw("rosters"), layers.silver_players, layers.player_rules(), layers.player_warnings()),
        "silver_teams": (lk.raw("teams"), layers.silver_teams, layers.team_rules(), layers.team_warnings()),
    }


def curate(lk: Lake, store: TableStore, name: str) -> DataFrame:
    """Write a cleaned table and, from the same pass, how many rows broke each rule to `quality_rules`."""
    raw, make, drops, warns = _curated_sources(lk)[name]
    observed, seen = layers.observe_rules(raw, drops, warns)
    table = store.overwrite(name, make(observed))
    counts = seen.get
    rows = [(name, rule, "drop" if rule in drops else "warn", counts["rows_checked"], counts[rule]) for rule in (*drops, *warns)]
    found = lk.spark.createDataFrame(rows, "table_name string, rule string, action string, rows_checked bigint, rows_failed bigint")
    store.append("quality_rules", found)
    return table


def silver_games(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    return curate(lake(spark, folder), store or new_store(spark, "curated"), "silver_games")


def silver_game_odds(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    return curate(lake(spark, folder), store or new_store(spark, "curated"), "silver_game_odds")


def silver_players(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    return curate(lake(spark, folder), store or new_store(spark, "curated"), "silver_players").drop("league_id")


def silver_teams(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    return curate(lake(spark, folder), store or new_store(spark, "curated"), "silver_teams")


def game_summaries(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return written(spark, "game_summaries", layers.game_summaries(lk.games_clean, layers.silver_game_odds(lk.odds)))


def team_performance(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, "team_performance", layers.team_performance(lake(spark, folder).games_clean))


def player_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, "player_statistics", layers.player_statistics(layers.silver_players(lake(spark, folder).raw("rosters"))))


def curated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the cleaned tables, then the summaries from them; how many rows broke each quality rule."""
    lk, store = lake(spark, folder), new_store(spark, "curated")
    clean = {name: curate(lk, store, name) for name in _curated_sources(lk)}
    store.overwrite("game_summaries", layers.game_summaries(clean["silver_games"], clean["silver_game_odds"]))
    store.overwrite("team_performance", layers.team_performance(clean["silver_games"]))
    store.overwrite("player_statistics", layers.player_statistics(clean["silver_players"]))
    return store.read("quality_rules")


def bronze_audit(spark: SparkSession, folder: str, ingested: datetime = RUN_TIME) -> DataFrame:
    """Copy the landed tables unchanged into bronze tables with audit columns; the rows that each holds."""
    lk, store = lake(spark, folder), new_store(spark, "bronze")
    sources = {
        "games": spark.read.parquet(f"{folder}/games.parquet"),
        "play_by_play": spark.read.parquet(f"{folder}/plays.parquet"),
        "rosters": spark.read.parquet(f"{folder}/rosters.parquet"),
        "teams": spark.read.parquet(f"{folder}/teams.parquet"),
        "game_predictions": spark.read.parquet(f"{folder}/pick_log.parquet"),
        "game_odds": lk.odds.select(*od.ODDS_TABLE_COLUMNS),
        "players": player_dimension(spark, folder),
    }
    audit = ["_source_table", "_source_schema", "_ingest_timestamp"]
    copies = [store.overwrite(name, layers.bronze_audit(rows, "landing", name, ingested)) for name, rows in sources.items()]
    return reduce(DataFrame.unionByName, [c.groupBy(*audit).agg(F.count("*").alias("rows")) for c in copies])


# --- root causes -------------------------------------------------------------------------------


def missed_grades(spark: SparkSession, folder: str) -> DataFrame:
    return rc.missed_grades(grades(lake(spark, folder))).select("grade_id", "game_id", "miss_types")


def _pit_targets(lk: Lake) -> DataFrame:
    return cal.training_targets(lk.schedule).select("game_id", "league_id", "season", "week", "home_team", "away_team")


def point_in_time_profiles(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    p = rc.point_in_time_profiles(lk.results, _pit_targets(lk))
    return p.select("game_id", *[f"{s}_profile_{c}" for s in ("home", "away") for c in ("games", "pf_mean", "pa_mean")])


def game_signals(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return rc.game_signals(lk.plays, lk.schedule)


def profile_swing(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    t = _pit_targets(lk)
    p = rc.point_in_time_profiles(lk.results, t).join(lk.schedule.select("game_id", "home_score", "away_score"), "game_id")
    return rc.profile_swing(p, F.col("home_score"), F.col("away_score")).select("game_id", "home_pf_swing", "away_pf_swing")


def rca_rows(lk: Lake) -> DataFrame:
    """Root-cause rows for every missed grade of the logged predictions."""
    g = grades(lk)
    snap = feat.ratings_snapshot(lk.ratings, g.select("league_id", "season", "week").distinct())
    return rc.rca_report(
        g, lk.pick_log, lk.results, lk.plays, lk.schedule, lk.rating_games, snap,
        F.lit("rca-standard"), F.col("prediction_run_id"), RUN_TIME,
    )


def projection_stages(spark: SparkSession, folder: str) -> DataFrame:
    return rca_rows(lake(spark, folder)).select(
        "grade_id", "game_id", "stage_source", "stage_pbp_home", "stage_pbp_away", "stage_nfelo_home",
        "stage_nfelo_away", "stage_market_home", "stage_market_away", "profile_source", "rca_home_games",
        "rca_away_games", "rca_home_pf_mean", "rca_home_pa_mean", "rca_away_pf_mean", "rca_away_pa_mean",
    )


def rank_causes(spark: SparkSession, folder: str) -> DataFrame:
    return rc.explode_causes(rca_rows(lake(spark, folder)))


def rca_report(spark: SparkSession, folder: str) -> DataFrame:
    return rca_rows(lake(spark, folder))


def unanalyzed_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Grades not yet explained, against a root-cause log holding the 2025 season's misses."""
    g = grades(lake(spark, folder))
    log = rc.missed_grades(g.where(F.col("season") == 2025)).select("grade_id")
    return rc.unanalyzed_misses(g, log)


def pick_miss_view(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return rc.pick_miss_view(grades(lk), rca_rows(lk))


def explode_causes(spark: SparkSession, folder: str) -> DataFrame:
    return rc.explode_causes(rca_rows(lake(spark, folder)))


def miss_narratives(spark: SparkSession, folder: str) -> DataFrame:
    return rc.miss_narratives(rca_rows(lake(spark, folder)))


# --- reports -----------------------------------------------------------------------------------


def _board(lk: Lake) -> DataFrame:
    return rp.latest_picks(lk.pick_log)


def latest_picks(spark: SparkSession, folder: str) -> DataFrame:
    return _board(lake(spark, folder)).select(
        "game_id", "prediction_id", "spread_pick", "spread_confidence", "total_pick", "total_confidence"
    )


def period_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.period_counts(lake(spark, folder).pick_log)


def high_confidence_picks(spark: SparkSession, folder: str) -> DataFrame:
    return rp.high_confidence_picks(_board(lake(spark, folder))).select(
        "league_id", F.col("rank").cast("int").alias("rank"), "game_id", "spread_confidence", "total_confidence"
    )


def pick_board_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.pick_board_summary(_board(lake(spark, folder)))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return rp.model_leaderboard(grades(lake(spark, folder))).withColumn("rank", F.col("rank").cast("int"))


def pick_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rp.pick_metrics(grades(lake(spark, folder)), ("season", "week"))


def best_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return rp.best_weeks(grades(lake(spark, folder))).withColumn("rank", F.col("rank").cast("int"))


def cause_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cause_summary(rca_rows(lake(spark, folder)))


def cause_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cause_by_week(rca_rows(lake(spark, folder)))


def missed_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Missed spread picks of each league's latest graded season."""
    g = rc.missed_grades(grades(lake(spark, folder)))
    seasons = g.groupBy("league_id").agg(F.max("season").alias("season"))
    return rp.missed_picks(g, seasons).select("grade_id", "game_id", "season", "week", "spread_pick", "spread_confidence")


def game_detail(spark: SparkSession, folder: str, game_id: str | None = None) -> DataFrame:
    """The newest root-cause row of one game: the one named, or the latest that has any."""
    rows = rca_rows(lake(spark, folder))
    chosen = rows.select("game_id").where(F.lit(game_id).isNull() | (F.col("game_id") == game_id))
    return rp.game_detail(rows, chosen.agg(F.max("game_id").alias("game_id")))


def turnover_misses(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return rp.turnover_misses(rc.missed_grades(grades(lk)), rc.game_signals(lk.plays, lk.schedule)).select(
        "grade_id", "game_id", "game_home_turnovers", "game_away_turnovers"
    )


def miss_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.miss_type_counts(rc.missed_grades(grades(lake(spark, folder))))


def stage_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Projected and actual scores by stage for each missed prediction that stored its stages."""
    lk = lake(spark, folder)
    stages = [f"{k}_proj_{s}" for k in ("pbp", "nfelo", "market") for s in ("home", "away")]
    g = gr.grade_predictions(lk.pick_log, lk.schedule, carry=stages)
    return rp.stage_comparison(rc.missed_grades(g))


def _current_loaded_weeks(lk: Lake) -> DataFrame:
    loaded = cal.loaded_weeks(lk.raw("plays"))
    latest = loaded.groupBy("league_id").agg(F.max("season").alias("season"))
    return loaded.join(latest, ["league_id", "season"], "left_semi")


def team_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Team scoring over all loaded weeks of each league's latest season."""
    lk = lake(spark, folder)
    return rp.team_scoring(lk.results, _current_loaded_weeks(lk))


def net_ratings(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return rp.net_ratings(rp.team_scoring(lk.results, _current_loaded_weeks(lk)))


def top_teams(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    weeks = rp.recent_loaded_weeks(cal.loaded_weeks(lk.raw("plays")), 4)
    return rp.top_teams(rp.net_ratings(rp.team_scoring(lk.results, weeks))).withColumn("rank", F.col("rank").cast("int"))


def localize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    p = lake(spark, folder).pick_log
    return p.select(
        "prediction_id",
        rp.localize_timestamp(F.col("predicted_at")).alias("predicted_at_la"),
        rp.localize_timestamp(F.col("kickoff_et")).alias("kickoff_la"),
    )


# --- jobs --------------------------------------------------------------------------------------

RUN_ISO = "2026-11-25T08:00:00-05:00"


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh table root for one run, inside the shared folder named by `spark.checkpoint.dir`."""
    import uuid

    return TableStore(spark, f"{checkpoint_dir(spark)}/gridcast-tables/{label}-{uuid.uuid4().hex[:12]}")


def bootstrap_checks(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """All bootstrap checks per league, stored; with `strict`, a failed blocking check then stops the run.

    The checks expect full-sized leagues of 32 teams, so a folder of smaller leagues is only reported on.
    """
    checks = written(spark, "bootstrap_checks", ck.bootstrap_checks(lake(spark, folder)))
    return enforce(checks) if strict else checks


def bootstrap_load(
    spark: SparkSession, folder: str, seasons: Sequence[int] | None = None, strict: bool = False, store: TableStore | None = None
) -> DataFrame:
    """First load of all stored tables; the rows that each holds. With `strict`, a failed blocking check stops the run."""
    return jobs.bootstrap_load(lake(spark, folder), store or new_store(spark, "tables"), seasons, strict)


def weekly_refresh(
    spark: SparkSession, folder: str, season: int | None = None, strict: bool = False, store: TableStore | None = None
) -> DataFrame:
    """Bring the stored tables up to date for one season (default: the running one); rows before and after."""
    return jobs.weekly_refresh(lake(spark, folder), store or new_store(spark, "tables"), season, strict)


def first_league(lk: Lake) -> DataFrame:
    return lk.schedule.agg(F.min("league_id").alias("league_id"))


def weekly_checks(spark: SparkSession, folder: str, league_id: int | None = None) -> DataFrame:
    """Checks of one league (default: the smallest id) for its current season; a failed blocking one stops the run."""
    lk = lake(spark, folder)
    ids = first_league(lk) if league_id is None else spark.createDataFrame([(league_id,)], "league_id bigint")
    return enforce(written(spark, "weekly_checks", ck.weekly_checks(lk, ids))).drop("league_id")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    from gridcast.operators.quality import duplicate_keys as dup

    lk = lake(spark, folder)
    return dup(
        {
            "games": (lk.raw("games"), ["game_id"]),
            "plays": (lk.raw("plays"), ["game_id", "play_id"]),
            "rosters": (lk.raw("rosters"), ["season", "gsis_id", "week", "team"]),
            "pick_log": (lk.raw("pick_log"), ["prediction_id"]),
        }
    )


def predict_week(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    lk = lake(spark, folder)
    return jobs.predict_week(lk, store or new_store(spark, "predict"), "run-2026-standard", RUN_ISO)


def grade_week(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Grades of the latest scored week; a `store` that lasts keeps what is graded from being graded again."""
    lk = lake(spark, folder)
    out = jobs.grade_week(lk, store or new_store(spark, "grade"), lk.pick_log, "grade-standard", RUN_TIME)
    return out.select(
        "prediction_id", "game_id", "season", "week", "spread_pick", "total_pick", "actual_spread_result",
        "actual_total_result", "spread_correct", "total_correct",
    )


def backfill_grades(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    lk = lake(spark, folder)
    return jobs.backfill_grades(lk, store or new_store(spark, "backfill"), lk.pick_log, "backfill-standard", RUN_TIME)


def backtest_season(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return jobs.backtest_season(lk, new_store(spark, "backtest"), jobs.finished_seasons(lk), RUN_ISO)


def season_backtest_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of replayed Monte Carlo picks in every finished season that has plays of the season before."""
    lk = lake(spark, folder)
    unplayed = F.col("home_score").isNull() & F.col("away_score").isNull()
    finished = lk.schedule.groupBy("league_id", "season").agg(F.bool_or(unplayed).alias("open")).where("not open").drop("open")
    before = lk.season_results.select("league_id", (F.col("season") + 1).cast("bigint").alias("season")).distinct()
    return ev.accuracy_by_week(jobs.backtest_picks(lk, finished.join(before, ["league_id", "season"])), lk.schedule)


def ensemble_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return ev.ensemble_weight_fit(lk.pick_log, lk.schedule)


def ensemble_vs_members(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return ev.ensemble_vs_members(lk.pick_log, lk.schedule)


def pick_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How many models back each ensemble pick, and how the pick ended."""
    lk = lake(spark, folder)
    return board.pick_agreement(lk.pick_log, lk.schedule)


def best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The best line and price now on offer for each pick on a game to come."""
    lk = lake(spark, folder)
    return board.best_quotes(_board(lk), lk.matched_feed, lk.schedule)


def pick_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each missed pick was winning for the last time."""
    lk = lake(spark, folder)
    return board.pick_turning_points(lk.pick_log, lk.schedule, lk.plays)


def elo_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Elo settings ranked per league by how well they foretell results."""
    return tuning.elo_tuning(lake(spark, folder).games_clean)


def situational_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Situational points learned from all finished games, next to the fixed ones."""
    return tuning.situational_fit(lake(spark, folder).schedule)


def season_outlook(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return outlook.season_outlook(lk.games_clean, lk.raw("teams"), lk.elo)


def blend_sweep(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return jobs.blend_sweep(lk, new_store(spark, "sweep"), jobs.finished_seasons(lk), RUN_ISO)


def multi_league_weekly_run(spark: SparkSession, folder: str) -> DataFrame:
    lk = lake(spark, folder)
    return jobs.multi_league_weekly_run(lk, new_store(spark, "weekly"), "weekly-standard", RUN_ISO)


def ingest_feed_odds(spark: SparkSession, folder: str, week: tuple[int, int, int] | None = None) -> DataFrame:
    """Feed odds of one `(league_id, season, week)`, upserted into odds tables if enough of its games have any.

    The default is the upcoming week of the league with the smallest id.
    """
    lk = lake(spark, folder)
    if week is None:
        chosen = cal.upcoming_weeks(lk.schedule).join(first_league(lk), "league_id", "left_semi")
    else:
        chosen = spark.createDataFrame([week], "league_id bigint, season bigint, week bigint")
    out = jobs.ingest_feed_odds(lk, new_store(spark, "feed"), chosen)
    return out.select(*[c for c in od.FEED_ODDS_COLUMNS if c != "league_id"])


# --- streams -----------------------------------------------------------------------------------


def stream_feed_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the feed snapshots as a stream into a fresh odds table; return the final table."""
    from gridcast.streaming.feed_odds import run_feed_stream

    lk = lake(spark, folder)
    store = new_store(spark, "feed-stream")
    out = run_feed_stream(
        spark, f"{folder.rstrip('/')}/odds_feed*.parquet", lk.schedule, lk.name_map, f"{store.root}/odds", f"{store.root}/_checkpoint"
    )
    return out.select("game_id", "spread_line", "total_line", "home_moneyline", "away_moneyline", "bookmaker")


def incremental_plays_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the play files as a stream into a fresh play table; return it."""
    from gridcast.streaming.plays import run_plays_stream

    lk = lake(spark, folder)
    store = new_store(spark, "plays-stream")
    out = run_plays_stream(
        spark, f"{folder.rstrip('/')}/plays*.parquet", lk.schedule, f"{store.root}/plays", f"{store.root}/_checkpoint"
    )
    return out.select("game_id", "play_id", "season", "week", "game_type", "epa")


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate per model, market and 0.05-wide confidence bucket over all graded picks."""
    return rp.confidence_calibration(grades(lake(spark, folder)))


def line_movement(spark: SparkSession, folder: str) -> DataFrame:
    """How each bookmaker's lines moved between the first and the last snapshot of a game."""
    return od.line_movement(lake(spark, folder).matched_feed)


def pick_returns(spark: SparkSession, folder: str) -> DataFrame:
    """What the newest pick per game, model and market would have earned at closing prices."""
    lk = lake(spark, folder)
    return rp.pick_returns(gr.grade_predictions(gr.latest_per_game(lk.pick_log), lk.schedule), lk.schedule)


def player_production(spark: SparkSession, folder: str) -> DataFrame:
    """What every player produced per season and role."""
    return pl.player_production(lake(spark, folder).plays, player_dimension(spark, folder))

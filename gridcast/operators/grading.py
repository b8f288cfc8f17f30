"""Prediction log reads and grading: latest runs, settlement, grades and accuracy summaries.

The prediction log is append-only; "latest" is decided by `predicted_at` read as an instant, then
`ingested_at`, never by physical order. Grading is one inner join of predictions to scored games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import round_to
from gridcast.functions.dedupe import latest_per_key

DEFAULT_MODEL = "monte_carlo"


def model_of(col: str = "model_id") -> Column:
    """The model id with NULL read as the Monte Carlo model (older runs did not store it)."""
    return F.coalesce(F.col(col), F.lit(DEFAULT_MODEL))


def predicted_instant(col: str = "predicted_at") -> Column:
    """`predicted_at` (ISO text with offset) as a timestamp."""
    return F.col(col).try_cast("timestamp")


def settle_spread(margin: Column, spread_line: Column) -> Column:
    """`home` or `away` for the side that covers `spread_line` (expected home margin), else `push`."""
    d = margin - spread_line
    return F.when(d > 0, "home").when(d < 0, "away").when(d == 0, "push")


def settle_total(total: Column, line: Column) -> Column:
    return F.when(total > line, "over").when(total < line, "under").when(total == line, "push")


def winner(home_team: Column, away_team: Column, home: Column, away: Column) -> Column:
    return F.when(home > away, home_team).when(away > home, away_team).when(home == away, F.lit("TIE"))


def scored_games(schedule: DataFrame) -> DataFrame:
    return schedule.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def settle_markets(schedule: DataFrame) -> DataFrame:
    """Winner and spread and total results of each scored game against its closing lines."""
    g = scored_games(schedule)
    h, a = F.col("home_score"), F.col("away_score")
    return g.select(
        "game_id",
        winner(F.col("home_team"), F.col("away_team"), h, a).alias("winner"),
        settle_spread(h - a, F.col("spread_line")).alias("spread_result"),
        settle_total(h + a, F.col("total_line")).alias("total_result"),
    )


def latest_run(predictions: DataFrame, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per `(league_id, season, week)`: the run with the latest `predicted_at` for the model.

    If the model has no rows in a week, every model's rows count. Ties go to the greater run id.
    """
    is_model = model_of() == F.lit(model_id)
    order = F.struct(is_model.alias("m"), predicted_instant().alias("t"), F.col("prediction_run_id").alias("r"))
    return predictions.groupBy("league_id", "season", "week").agg(
        F.max_by("prediction_run_id", order).alias("prediction_run_id")
    )


def latest_per_game(predictions: DataFrame, model_id: str | None = None) -> DataFrame:
    """Newest prediction per `(game_id, model_id)` (or per game of one model); of equally new ones the fullest row."""
    p = predictions.withColumn("model_id", model_of())
    if model_id is not None:
        p = p.where(F.col("model_id") == model_id)
    filled = F.size(F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), 1) for c in p.columns])))
    return latest_per_key(p, ["game_id", "model_id"], [predicted_instant(), F.col("ingested_at"), filled, F.col("prediction_id")])


GRADE_CONTEXT = (
    "prediction_run_id", "league_id", "game_type", "gameday", "away_abbr", "home_abbr", "spread_pick",
    "spread_side", "spread_confidence", "total_pick", "total_confidence", "proj_away_score",
    "proj_home_score", "proj_total", "predicted_at", "market_blend", "pick_threshold",
)


def grade_predictions(predictions: DataFrame, schedule: DataFrame, carry=()) -> DataFrame:
    """Grade each prediction of a scored game with the schedule's score and closing lines.

    Exact repeats collapse. `*_correct` is NULL on a push or without a pick; errors are projected
    minus actual (2 dp); `grade_id` is the prediction id. The schedule's lines, `game_type` and
    `gameday` replace the prediction's. `carry` names extra prediction columns to keep.
    """
    g = scored_games(schedule).select(
        "game_id",
        F.col("home_team").alias("_home_team"),
        F.col("away_team").alias("_away_team"),
        "home_score",
        "away_score",
        F.col("spread_line").alias("_spread_line"),
        F.col("total_line").alias("_total_line"),
        F.col("game_type").alias("_game_type"),
        F.col("gameday").alias("_gameday"),
    )
    p = predictions.distinct().join(g, "game_id", "inner")
    h, a = F.col("home_score"), F.col("away_score")
    spread_result = settle_spread(h - a, F.col("_spread_line"))
    total_result = settle_total(h + a, F.col("_total_line"))
    p = p.withColumns(
        {
            "actual_winner": winner(F.col("_home_team"), F.col("_away_team"), h, a),
            "actual_spread_result": spread_result,
            "actual_total_result": total_result,
            "game_type": F.col("_game_type"),
            "gameday": F.col("_gameday"),
            "away_spread": F.col("_spread_line"),
            "home_spread": -F.col("_spread_line"),
            "total_line": F.col("_total_line"),
        }
    )
    spread_push = F.col("actual_spread_result") == "push"
    total_push = F.col("actual_total_result") == "push"
    proj_total = F.coalesce(F.col("proj_total"), F.col("proj_home_score") + F.col("proj_away_score"))
    return p.select(
        F.col("prediction_id").alias("grade_id"),
        "prediction_id",
        "game_id",
        "model_id",
        "season",
        "week",
        "actual_winner",
        "actual_spread_result",
        "actual_total_result",
        F.when(~spread_push & F.col("spread_side").isNotNull(), F.col("spread_side") == F.col("actual_spread_result")).alias(
            "spread_correct"
        ),
        F.when(~total_push & F.col("total_pick").isNotNull(), F.lower(F.col("total_pick")) == F.col("actual_total_result")).alias(
            "total_correct"
        ),
        spread_push.alias("spread_push"),
        total_push.alias("total_push"),
        round_to(F.col("proj_away_score") - a, 2).alias("away_score_error"),
        round_to(F.col("proj_home_score") - h, 2).alias("home_score_error"),
        round_to(proj_total - (h + a), 2).alias("total_error"),
        F.col("away_score").alias("actual_away_score"),
        F.col("home_score").alias("actual_home_score"),
        "away_spread",
        "home_spread",
        "total_line",
        *GRADE_CONTEXT,
        *carry,
    )


def stamp_grades(grades: DataFrame, grading_run_id: str, graded_at) -> DataFrame:
    """Add the grading run id and time before appending to the grade log."""
    return grades.withColumns(
        {"grading_run_id": F.lit(grading_run_id), "graded_at": F.lit(graded_at).cast("timestamp")}
    )


def ungraded_predictions(predictions: DataFrame, grades: DataFrame) -> DataFrame:
    """Predictions without a grade (anti-join on `prediction_id`)."""
    return predictions.join(grades.select("prediction_id"), "prediction_id", "left_anti")


def accuracy_summary(grades: DataFrame, keys=("league_id", "model_id"), threshold: float = 0.55) -> DataFrame:
    """Per key: graded rows, per-market games, hits, accuracy and high-confidence accuracy, and MAEs."""

    def market(prefix: str, correct: str, conf: str) -> list[Column]:
        c = F.col(correct)
        hc = c.isNotNull() & (F.col(conf) >= threshold)
        games = F.count(c)
        hits = F.count_if(c)
        hc_games = F.count_if(hc)
        return [
            games.alias(f"{prefix}_games"),
            hits.alias(f"{prefix}_hits"),
            F.try_divide(hits, games).alias(f"{prefix}_accuracy"),
            hc_games.alias(f"{prefix}_hc_games"),
            F.try_divide(F.count_if(hc & c), hc_games).alias(f"{prefix}_hc_accuracy"),
        ]

    return grades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games_graded"),
        *market("spread", "spread_correct", "spread_confidence"),
        *market("total", "total_correct", "total_confidence"),
        F.avg(F.abs("home_score_error")).alias("mae_home"),
        F.avg(F.abs("away_score_error")).alias("mae_away"),
        F.avg(F.abs("total_error")).alias("mae_total"),
    )


def run_summary(predictions: DataFrame) -> DataFrame:
    """Per prediction run: rows, models, mean confidences and first prediction time."""
    p = predictions.distinct()
    return p.groupBy("prediction_run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(model_of()).alias("models"),
        F.avg("spread_confidence").alias("mean_spread_confidence"),
        F.avg("total_confidence").alias("mean_total_confidence"),
        F.min_by("predicted_at", predicted_instant()).alias("predicted_at"),
    )


def prediction_log(
    picks: DataFrame, prediction_run_id: str, predicted_at: str, pbp_season: Column | None = None, config=None
) -> DataFrame:
    """Stamp pick rows for the prediction log: ids `run:model:game`, time and parameters."""
    from gridcast.config import SimulationConfig

    cfg = config or SimulationConfig()
    return picks.withColumns(
        {
            "prediction_run_id": F.lit(prediction_run_id),
            "prediction_id": F.concat_ws(":", F.lit(prediction_run_id), model_of(), F.col("game_id")),
            "predicted_at": F.lit(predicted_at),
            "n_simulations": F.lit(cfg.n_simulations).cast("bigint"),
            "pbp_season": pbp_season if pbp_season is not None else (F.col("season") - 1).cast("bigint"),
            "market_blend": F.lit(cfg.market_blend),
            "pick_threshold": F.lit(cfg.pick_threshold),
            "home_field_advantage": F.lit(cfg.home_field_advantage),
            "random_seed": F.lit(cfg.random_seed).cast("bigint"),
            "ingested_at": F.current_timestamp(),
        }
    )

"""The logs that runs append to, with their columns: created empty, and completed when columns are added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.schemas import PICK_LOG
from gridcast.sources.sinks import TableStore

LOGS = {
    "game_predictions": PICK_LOG,
    "prediction_grades": (
        "grade_id string, prediction_id string, game_id string, model_id string, season bigint, week bigint, actual_winner string, "
        "actual_spread_result string, actual_total_result string, spread_correct boolean, total_correct boolean, spread_push boolean, "
        "total_push boolean, away_score_error double, home_score_error double, total_error double, actual_away_score double, "
        "actual_home_score double, away_spread double, home_spread double, total_line double, prediction_run_id string, league_id bigint, "
        "game_type string, gameday string, away_abbr string, home_abbr string, spread_pick string, spread_side string, "
        "spread_confidence double, total_pick string, total_confidence double, proj_away_score double, proj_home_score double, "
        "proj_total double, predicted_at string, market_blend double, pick_threshold double, grading_run_id string, graded_at timestamp"
    ),
    "prediction_rca": (
        "rca_id string, grade_id string, prediction_id string, game_id string, model_id string, league_id bigint, season bigint, "
        "week bigint, game_type string, away_abbr string, home_abbr string, miss_types string, primary_cause string, "
        "cause_summary string, prediction_run_id string, rca_run_id string, grading_run_id string, analyzed_at timestamp"
    ),
}


def ensure_logs(store: TableStore) -> DataFrame:
    """Create missing logs and add the columns that older ones lack; what was done, and the rows of each log."""
    report = None
    for name, schema in LOGS.items():
        before = store.read(name)
        table = store.ensure(name, schema)
        added = [] if before is None else sorted(set(table.columns) - set(before.columns))
        row = table.agg(F.lit(name).alias("table_name"), F.lit(before is None).alias("created"), F.lit(",".join(added)).alias("added_columns"), F.count("*").alias("rows"))
        report = row if report is None else report.unionByName(row)
    return report

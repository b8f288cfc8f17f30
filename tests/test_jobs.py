"""End-to-end jobs: grading is applied once, the coverage gate stops writes, predictions are logged."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.operators import calendar as cal
from gridcast.operators import odds as od
from gridcast.plans import jobs
from gridcast.plans.tables import Lake
from gridcast.sources.sinks import TableStore, replace_season_partition, write_by_season

WHEN = datetime(2026, 11, 25, 13, 0, tzinfo=timezone.utc)


@pytest.fixture()
def lake(spark, small):
    return Lake(spark, small)


def test_grade_week_grades_each_prediction_once(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    first = jobs.grade_week(lake, store, lake.pick_log, "grade-1", WHEN, None)
    n = first.count()
    second = jobs.grade_week(lake, store, lake.pick_log, "grade-2", WHEN, None)
    assert second.count() == 0
    assert store.read("prediction_grades").count() == n
    ids = store.read("prediction_grades").select("prediction_id")
    assert ids.distinct().count() == ids.count()


def test_feed_ingest_below_minimum_writes_nothing(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    weeks = cal.upcoming_weeks(lake.schedule)
    with pytest.raises(jobs.CoverageTooLow):
        jobs.ingest_feed_odds(lake, store, weeks, minimum=1.01)
    for table in ("game_odds", "game_odds_latest", "odds_lines", "odds_ingest_gaps"):
        assert not store.exists(table)


def test_feed_ingest_upserts_covered_weeks(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    gate = od.coverage_gate(lake.schedule, lake.feed_odds).where("passed AND matched > 0")
    weeks = gate.select("league_id", "season", "week")
    if weeks.isEmpty():
        pytest.skip("no feed week passes the coverage gate at this size")
    out = jobs.ingest_feed_odds(lake, store, weeks)
    assert out.select("game_id").distinct().count() == out.count()
    again = jobs.ingest_feed_odds(lake, store, weeks)
    assert again.count() == out.count()
    assert store.read("game_odds").count() == store.read("game_odds").select("game_id").distinct().count()


def test_predict_week_logs_one_row_per_game(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    try:
        logged = jobs.predict_week(lake, store, "run-test", "2026-11-25T08:00:00-05:00")
    except jobs.NothingToPredict:
        pytest.skip("no upcoming week with lines at this size")
    games = logged.select("game_id").distinct().count()
    assert logged.count() == games > 0
    assert logged.where(F.col("prediction_id") != F.concat_ws(":", F.lit("run-test"), F.lit("monte_carlo"), "game_id")).isEmpty()


def test_load_plays_reports_each_season_or_fails(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    with pytest.raises(jobs.MissingSeason, match="1999"):
        jobs.load_plays(lake, store, [2026, 1999], skip_missing=False)
    assert not store.exists("plays")
    plays = jobs.load_plays(lake, store, [2026, 1999])
    report = {r["season"]: (r["rows"], r["status"]) for r in store.read("plays_report").collect()}
    assert report == {2026: (plays.count(), "written"), 1999: (0, "skipped")}
    assert {"desc", "air_yards", "passer_player_id"} <= set(plays.columns)


def test_closing_odds_job_writes_its_four_tables(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    n = jobs.ingest_closing_odds(lake, store).count()
    assert n == lake.odds.count() == store.read("game_odds_latest").count()
    assert store.exists("odds_lines") and store.exists("odds_ingest_gaps")


def test_weekly_run_keeps_feed_odds(spark, lake, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    steps = jobs.multi_league_weekly_run(lake, store, "run-test", "2026-11-25T08:00:00-05:00", ("monte_carlo",))
    fed = steps.where("step = 'feed_odds'").agg(F.sum("rows")).first()[0]
    assert fed and store.read("game_odds").where("source = 'odds_api'").count() == fed


def test_season_swap_moves_games_and_clears_empty_seasons(spark, tmp_path):
    path, columns = str(tmp_path / "games"), "game_id string, season bigint, ingested_at bigint"
    stored = spark.createDataFrame([("a", 2024, 1), ("b", 2024, 1), ("c", 2025, 1), ("d", None, 1)], columns)
    write_by_season(stored, path)

    def swap(rows):
        table = replace_season_partition(spark, path, spark.createDataFrame(rows, columns), 2025, schema=stored.schema)
        return {tuple(r) for r in table.select(*stored.columns).collect()}

    after = {("b", 2024, 1), ("a", 2025, 3), ("d", None, 1)}
    for _ in range(2):
        assert swap([("a", 2025, 2), ("a", 2025, 3), ("x", 2023, 9)]) == after
    assert swap([]) == after - {("a", 2025, 3)}

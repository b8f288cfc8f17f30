"""Tables that last between runs: first load, logs, grades, Elo history and rule counts."""

from __future__ import annotations

import random

import pytest

from gridcast.operators import elo
from gridcast.operators.features import elo_ratings
from gridcast.plans import runs
from gridcast.sources.logs import LOGS, ensure_logs
from gridcast.sources.sinks import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def test_first_load_twice_leaves_the_same_rows(spark, small, store):
    first = {r.table_name: r.rows for r in runs.bootstrap_load(spark, small, store=store).collect()}
    assert len(first) == 10 and first["games"] == runs.lake(spark, small).schedule.count() and min(first[t] for t in ("play_by_play", "players", "odds_lines")) > 0
    again = runs.bootstrap_load(spark, small, store=store)
    assert {r.table_name: r.rows for r in again.collect()} == first
    assert store.read("bootstrap_checks").where("blocking and not passed").count() > 0
    assert store.read("comment_report").where("status = 'applied'").count() > 0
    with pytest.raises(Exception, match="team_count"):
        runs.bootstrap_load(spark, small, strict=True, store=store)


def test_second_grading_adds_nothing(spark, small, store):
    graded = runs.grade_week(spark, small, store).count()
    assert graded > 0
    runs.grade_week(spark, small, store)
    assert store.read("prediction_grades").count() == graded


def test_logs_are_created_and_completed(spark, store):
    old = spark.createDataFrame([("p1", "g1"), ("p1", "g1"), ("p2", None)], "prediction_id string, game_id string")
    store.overwrite("game_predictions", old)
    got = {r.table_name: r for r in ensure_logs(store).collect()}
    assert {t: (r.created, r.rows) for t, r in got.items()} == {"game_predictions": (False, 3), "prediction_grades": (True, 0), "prediction_rca": (True, 0)}
    assert "model_id" in got["game_predictions"].added_columns.split(",") and got["prediction_rca"].added_columns == ""
    assert store.read("game_predictions").where("model_id is null").count() == 3
    assert [(r.created, r.added_columns, r.rows) for r in ensure_logs(store).collect()] == [(False, "", 3), (False, "", 0), (False, "", 0)]
    store.append("prediction_grades", spark.createDataFrame([("x",)], "grade_id string"))
    assert store.read("prediction_grades").count() == 1 and len(LOGS) == 3


GAME = "league_id bigint, season bigint, week bigint, game_id string, game_type string, gameday string, home_team string, away_team string, home_score double, away_score double"


def replay(games):
    """Every side's rating before and after each game, by a plain loop."""
    rows, table = {}, {}
    scored = [g for g in games if g[8] is not None]
    for league, _, week, game, _, day, home, away, h, a in sorted(scored, key=lambda g: (g[5] is None, g[5] or "", g[2], g[3])):
        before = [table.get((league, t), (1500.0, 0)) for t in (home, away)]
        chance = 1 / (1 + 10 ** ((before[1][0] - before[0][0] - 48) / 400))
        gain = 20 * ((h > a) + 0.5 * (h == a) - chance)
        for side, (team, sign) in enumerate(((home, 1), (away, -1))):
            table[league, team] = (before[side][0] + sign * gain, before[side][1] + 1)
            rows[game, side == 0] = (team, before[side][1] + 1, before[side][0], before[side][0] + sign * gain)
    return rows


def test_plays_are_not_shuffled_to_drop_copies(spark, odd):
    from gridcast.functions.dedupe import FILE_PATH, ROW_INDEX, drop_older_copies, latest_per_key

    plays, order = runs.lake(spark, odd).raw("plays"), ["ingested_at", FILE_PATH, ROW_INDEX]
    kept = drop_older_copies(plays, ["game_id", "play_id"], order)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    places = [FILE_PATH, ROW_INDEX]
    expected = latest_per_key(plays, ["game_id", "play_id"], order, keep=places).select(*places)
    assert kept.count() == expected.count() < plays.count()
    assert kept.select(*places).exceptAll(expected).isEmpty()


def test_a_replaced_season_hides_its_older_version(spark, store):
    rows = spark.createDataFrame([(1, 2024), (2, 2025), (3, 2025)], "id long, season int")
    store.overwrite("t", rows, ["season"])
    store.overwrite_season("t", 2025, rows.where("id = 3"))
    store.overwrite_season("t", 2026, rows.where("id = 1"))
    assert sorted(map(tuple, store.read("t").collect())) == [(1, 2024), (1, 2026), (3, 2025)]
    store.overwrite("t", rows, ["season"])
    assert store.read("t").count() == 3 and not store.season_parts("t")


def test_partitioned_writes_do_not_sort_rows_by_season(spark, store, tmp_path, monkeypatch):
    """Rows stay whole with more seasons than a task keeps open and with an unknown one; so does the session's setting."""
    from pyspark.sql import DataFrameWriter

    setting, real, plans = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    rows = spark.createDataFrame([(i, 1900 + i % 90 if i else None) for i in range(200)], "id long, season int").coalesce(1)
    spark.sql(f"CREATE TABLE by_season (id long, season int) USING parquet PARTITIONED BY (season) LOCATION '{tmp_path}/by_season'")

    def planned(writer, path):
        plans.append(spark.sql("EXPLAIN INSERT INTO by_season SELECT id, CAST(id % 9 AS int) FROM range(99)").first()[0])
        real(writer, path)

    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", planned)
        before = spark.conf.get(setting)
        written = store.overwrite("t", rows, ["season"])
        assert spark.conf.get(setting) == before
    finally:
        spark.sql("DROP TABLE by_season")
    assert len(plans) == 1 and "Insert" in plans[0] and "Sort" not in plans[0]
    assert sorted(map(tuple, written.collect()), key=lambda r: r[0]) == sorted(map(tuple, rows.collect()), key=lambda r: r[0])


PLAY = "game_id string, play_id double, season int, passer_player_id string, passer_player_name string, rusher_player_id string"

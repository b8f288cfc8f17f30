"""The plays known before a game: the prior season and earlier weeks of its own, in the same league."""

from __future__ import annotations

from gridcast.operators import calendar as cal


def test_window_holds_prior_season_and_earlier_weeks_and_repeats_no_play_before_its_only_join(spark):
    plays = spark.createDataFrame(
        [(1, "p", 1.0, 2024, 9), (1, "a", 1.0, 2025, 1), (1, "a", 2.0, 2025, 1), (1, "b", 1.0, 2025, 2), (1, "c", 1.0, 2025, 3),
         (1, "old", 1.0, 2023, 1), (2, "x", 1.0, 2025, 1), (1, "b", 9.0, 2024, 1), (1, "w", 1.0, 2024, None)],
        "league_id bigint, game_id string, play_id double, season int, week int",
    )
    targets = spark.createDataFrame(
        [(1, "b", 2025, 2), (1, "d", 2025, 2), (2, "y", 2025, 1), (1, "n", 2025, None)], "league_id bigint, game_id string, season bigint, week bigint"
    )
    window = cal.training_window(plays, targets)
    known = {("p", 1.0), ("a", 1.0), ("a", 2.0), ("w", 1.0)}
    got = [(r["target_game_id"], r["game_id"], r["play_id"]) for r in window.collect()]
    assert sorted(got) == sorted([("b", *k) for k in known] + [("d", *k) for k in known | {("b", 9.0)}])
    assert window._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1

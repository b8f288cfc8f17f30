"""Line movement, betting returns and player production on small made-up rows with known results."""

from __future__ import annotations

import pytest

from gridcast.operators import odds, reports
from gridcast.plans import runs

FEED = """game_id string, fetched_at int, home_name string, bookmakers array<struct<key string, markets array<struct<
key string, outcomes array<struct<name string, point double>>>>>>"""


def test_line_movement_takes_each_line_by_itself(spark):
    def book(key, home=None, over=None):
        return (key, [("spreads", [("Reds", home), ("Blues", 99.0)]), ("totals", [("Over", over), ("Under", 99.0)])])

    rows = [
        ("g", 3, "Reds", [book("DK", -4.0, 44.0), book("empty")]),
        ("g", 1, "Reds", [book("dk", -3.0)]),
        ("g", 2, "Reds", [book("dk", None, 41.0), book(None, 1.0, 1.0)]),
        ("g", 3, "Reds", [book("dk", -5.0, 44.0)]),
        ("h", 1, "Reds", None),
        (None, 1, "Reds", [book("dk", 7.0, 7.0)]),
    ]
    feed = spark.createDataFrame(rows, FEED)
    got = [tuple(r) for r in odds.line_movement(feed.unionByName(feed)).collect()]
    assert got == [("g", "dk", 3, -3.0, -4.0, -1.0, 41.0, 44.0, 3.0)]


def test_returns_at_american_odds(spark):
    graded = """game_id string, league_id int, season int, model_id string, spread_side string, spread_correct boolean, spread_push boolean,
    spread_confidence double, total_pick string, total_correct boolean, total_push boolean, total_confidence double"""
    rows = [
        ("a", 1, 9, None, "home", True, False, 0.6, "Over", None, True, 0.5),
        ("b", 1, 9, None, "away", True, False, 0.55, "Under", False, False, None),
        ("c", 1, 9, None, "home", False, False, 0.7, None, None, False, None),
        ("d", 1, 9, None, "home", True, False, 0.7, "Over", True, False, 0.5),
    ]
    closing = "game_id string, season int, home_spread_odds double, away_spread_odds double, over_odds double, under_odds double"
    prices = [("a", 2025, -200.0, None, -110.0, None), ("b", 2025, None, 150.0, None, 100.0), ("c", 2025, -110.0, None, None, None), ("d", 2025, 99.0, None, None, None)]
    got = reports.pick_returns(spark.createDataFrame(rows, graded), spark.createDataFrame(prices, closing)).orderBy("market").collect()
    assert [tuple(r) for r in got] == [
        (1, 2025, "monte_carlo", "spread", True, 3, 2, 1, 0, pytest.approx(1.0), pytest.approx(1 / 3)),
        (1, 2025, "monte_carlo", "total", False, 2, 0, 1, 1, -1.0, -0.5),
    ]


@pytest.mark.parametrize("run, key", [
    (runs.line_movement, ["game_id", "bookmaker"]),
    (runs.pick_returns, ["league_id", "season", "model_id", "market", "confident"]),
    (runs.player_production, ["league_id", "season", "player_id", "role"]),
])
def test_one_row_per_key(spark, small, run, key):
    rows = run(spark, small).select(*key).collect()
    assert len(rows) == len(set(rows)) > 0

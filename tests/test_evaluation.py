"""Season outlook, ensemble weights and comparison, and replayed accuracy on small made-up seasons."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from gridcast.config import ENSEMBLE_WEIGHTS
from gridcast.operators import evaluation as ev
from gridcast.operators.outlook import season_outlook

GAMES = "league_id bigint, season bigint, week bigint, game_id string, game_type string, home_team string, away_team string, home_score double, away_score double"
TEAMS = "league_id bigint, season bigint, team string, conference string, division string, ingested_at timestamp"


def test_outlook_is_close_to_all_outcomes(spark):
    import datetime as dt

    played = [("A", "B", 20, 10), ("C", "D", 7, 7), ("B", "C", 3, 9), ("E", "A", 14, 21)]
    to_come = [("A", "C"), ("D", "B"), (" b", "A"), ("C", "E"), ("D", "F")]
    games = [(1, 2026, 1, f"p{i}", "REG", *g[:2], float(g[2]), float(g[3])) for i, g in enumerate(played)]
    games += [(1, 2026, 2, f"u{i}", "REG", *g, None, None) for i, g in enumerate(to_come)]
    games += [(1, 2025, 1, "old", "REG", "A", "B", 1.0, 0.0), (1, 2026, 3, "cup", "SB", "A", "B", None, None)]
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    teams = [(1, 2026, t, "West", "North", late) for t in "ABCD"] + [(1, 2026, "A", "East", "Old", early), (1, 2026, "E", "East", None, late)]
    ratings = {"A": 1600.0, "B": 1480.0, "C": 1550.5, "E": 1400.0}
    elo = spark.createDataFrame([(1, t, r) for t, r in ratings.items()], "league_id bigint, team string, elo double")
    rows = season_outlook(spark.createDataFrame(games, GAMES), spark.createDataFrame(teams, TEAMS), elo).collect()
    got = {r.team: r for r in rows}

    wins = {"A": 2.0, "B": 0.0, "C": 1.5, "D": 0.5, "E": 0.0, "F": 0.0}
    clean = [(h.strip().upper(), a) for h, a in to_come]
    chance = [1 / (1 + 10 ** ((ratings.get(a, 1500) - ratings.get(h, 1500) - 48) / 400)) for h, a in clean]
    games_of = {t: sum(t in g[:2] for g in played) + sum(t in g for g in clean) for t in wins}
    expected, title = dict(wins), dict.fromkeys("ABCD", 0.0)
    for result in product([True, False], repeat=len(clean)):
        p, final = 1.0, dict(wins)
        for home_wins, c, (h, a) in zip(result, chance, clean):
            p *= c if home_wins else 1 - c
            final[h if home_wins else a] += 1
        rate = {t: round(final[t] / games_of[t], 9) for t in "ABCD"}
        first = [t for t in rate if rate[t] == max(rate.values())]
        for t in first:
            title[t] += p / len(first)
    for (h, a), c in zip(clean, chance):
        expected[h] += c
        expected[a] += 1 - c
    assert set(got) == set(wins)
    for t, r in got.items():
        assert (r.season, r.wins, r.games_left) == (2026, wins[t], sum(t in g for g in clean))
        assert r.expected_wins == pytest.approx(expected[t])
        assert r.title_pct is None if t in "EF" else abs(r.title_pct - title[t]) < 0.02
    assert sum(got[t].title_pct for t in "ABCD") == pytest.approx(1)


def test_best_weights_are_no_worse_than_any_other():
    draw = np.random.default_rng(3)
    for members in (2, 3, 7):
        p = draw.random((400, members))
        y = (0.7 * p[:, 0] + 0.3 * p[:, 1] + 0.4 * draw.random(400) > 0.7).astype(float)
        rows = np.column_stack([p, y])
        products = rows.T @ rows / len(rows)
        found = ev.best_weights(products, members)
        assert found.min() >= 0 and found.sum() == pytest.approx(1)
        assert ev.squared_error(products, found) == pytest.approx(np.mean((p @ found - y) ** 2))
        for other in draw.dirichlet(np.full(members, 0.4), 4000):
            assert ev.squared_error(products, found) <= ev.squared_error(products, other) + 1e-9


PICKS = (
    "prediction_id string, prediction_run_id string, model_id string, league_id bigint, game_id string, season bigint, week bigint, predicted_at string, "
    "ingested_at timestamp, home_cover_pct double, over_pct double, spread_pick string, spread_side string, total_pick string"
)


@pytest.fixture(scope="module")
def schedule(spark):
    """Four made-up games: home covers and over, away covers and under, two pushes, not played."""
    rows = [("g1", 1, 30.0, 10.0, 3.0, 35.0), ("g2", 1, 10.0, 20.0, 3.0, 35.0), ("g3", 1, 20.0, 17.0, 3.0, 37.0), ("g4", 1, None, None, 3.0, 35.0)]
    frame = spark.createDataFrame(rows, "game_id string, week bigint, home_score double, away_score double, spread_line double, total_line double")
    return frame.selectExpr("*", "1L as league_id", "2025L as season", "'H' as home_team", "'A' as away_team", "'REG' as game_type", "'2025-01-01' as gameday")


def _pick(run, model, game, hour, side, total, p=0.5, ingested=None):
    import datetime as dt

    at = f"2025-01-01T{hour:02d}:00:00+00:00"
    return (f"{run}:{model}", run, model, 1, game, 2025, 1, at, ingested or dt.datetime(2025, 1, 2), p, p, side and side.upper(), side, total)


def _with_grade_columns(frame):
    from pyspark.sql import functions as F

    from gridcast.operators.grading import GRADE_CONTEXT

    return frame.select("*", *[F.lit(None).cast("double").alias(c) for c in (*GRADE_CONTEXT, "home_spread", "away_spread", "total_line") if c not in frame.columns])


def test_ensemble_is_compared_in_its_newest_run(spark, schedule):
    rows = [
        _pick("r1", "ensemble", "g1", 9, "away", "Under"), _pick("r1", "elo", "g1", 9, "away", "Under"),
        _pick("r2", "ensemble", "g1", 10, "home", "Over"), _pick("r2", "elo", "g1", 10, "away", "Over"), _pick("r2", None, "g1", 10, "home", None),
        _pick("r2", "ensemble", "g2", 10, "home", "Under"), _pick("r2", "elo", "g2", 10, "away", "Over"),
        _pick("r2", "ensemble", "g3", 10, "home", "Over"), _pick("r2", "elo", "g3", 10, "home", "Over"), _pick("r2", "poisson", "g3", 10, "home", "Over"),
        _pick("r2", "ensemble", "g4", 10, "home", "Over"), _pick("r2", "epa_margin", "g4", 10, "home", "Over"),
        _pick("r3", "elo", "g1", 12, "home", "Over"),
    ]
    got = {r.model_id: tuple(r)[2:] for r in ev.ensemble_vs_members(_with_grade_columns(spark.createDataFrame(rows, PICKS)), schedule).collect()}
    assert got == {
        "elo": (2, 0.5, 0.5, 2, 1.0, 0.5),
        "monte_carlo": (1, 1.0, 1.0, 0, None, None),
        "poisson": (0, None, None, 0, None, None),
    }


def test_weights_come_from_the_newest_complete_run(spark, schedule):
    members = list(ENSEMBLE_WEIGHTS)
    rows = [_pick("r1", m, g, 9, "home", "Over", p=(0.9 if g == "g1" else 0.2) if m == "elo" else 0.5) for m in members for g in ("g1", "g2", "g3", "g4")]
    rows += [_pick("r2", m, "g1", 10, "home", "Over", p=0.0) for m in members[1:]]
    got = ev.ensemble_weight_fit(_with_grade_columns(spark.createDataFrame(rows, PICKS)), schedule).collect()
    assert len(got) == 14 and {r.observations for r in got} == {2}
    for r in got:
        assert r.weight == pytest.approx(1.0 if r.model_id == "elo" else 0.0, abs=1e-6)
        assert r.loss == pytest.approx((0.1**2 + 0.2**2) / 2)
        fixed = ENSEMBLE_WEIGHTS["elo"]
        assert r.fixed_loss == pytest.approx(((0.5 - 0.4 * fixed) ** 2 + (0.5 - 0.3 * fixed) ** 2) / 2)


def test_replayed_accuracy_by_week_and_season(spark, schedule):
    rows = [_pick("r", "monte_carlo", g, 9, s, t) for g, s, t in (("g1", "home", "Under"), ("g2", "away", "Under"), ("g3", "home", "Over"), ("g4", "home", "Over"))]
    got = {tuple(r) for r in ev.accuracy_by_week(spark.createDataFrame(rows, PICKS), schedule).collect()}
    assert got == {(1, 2025, w, 3, 2, 2, 1.0, 2, 1, 0.5) for w in (1, None)}

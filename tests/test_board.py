"""Agreement behind picks, best quotes, turning points and learned settings, on small made-up games."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridcast.operators import tuning

SCHEDULE = (
    "league_id bigint, season bigint, week bigint, game_id string, game_type string, gameday string, home_team string, away_team string, "
    "home_score double, away_score double, spread_line double, total_line double, div_game bigint, roof string, temp double, wind double"
)
PICKS = (
    "league_id bigint, season bigint, week bigint, game_id string, model_id string, prediction_run_id string, prediction_id string, predicted_at string, "
    "ingested_at timestamp, spread_side string, total_pick string, spread_confidence double, total_confidence double"
)
NOON = dt.datetime(2026, 1, 1, 12)


def game(game_id, home=None, away=None, spread=3.0, total=40.0, **more):
    row = dict(league_id=1, season=2026, week=1, game_id=game_id, game_type="REG", gameday="2026-01-01", home_team="A", away_team="B",
               home_score=home, away_score=away, spread_line=spread, total_line=total, div_game=0, roof=None, temp=None, wind=None)
    return tuple({**row, **more}.values())


def pick(game_id, model, side, total, run="r2", at="2026-01-02T00:00:00Z", spread_confidence=0.6, total_confidence=None):
    return (1, 2026, 1, game_id, model, run, f"{run}-{game_id}-{model}", at, NOON, side, total, spread_confidence, total_confidence)


def test_elo_settings_are_ranked_like_a_plain_replay(spark):
    draw = np.random.default_rng(5)
    games = []
    for league in (1, 2):
        for i in range(60):
            home, away = draw.choice(list("ABCDE"), 2, replace=False)
            day = None if i == 30 else f"2026-01-{1 + i % 28:02d}"
            games.append(game(f"g{i:02d}", float(draw.integers(3)), float(draw.integers(3)), league_id=league, gameday=day, home_team=str(home), away_team=str(away)))
    games.append(game("open", league_id=3))
    rows = tuning.elo_tuning(spark.createDataFrame(games, SCHEDULE), (10, 40), (0, 48)).collect()
    assert len(rows) == 8
    for league in (1, 2):
        expected = []
        played = sorted((g for g in games if g[0] == league), key=lambda g: (g[5] is None, g[5] or "", g[2], g[3]))
        for k in (10.0, 40.0):
            for edge in (0.0, 48.0):
                elo, loss = {}, 0.0
                for g in played:
                    h, a = elo.get(g[6], 1500.0), elo.get(g[7], 1500.0)
                    miss = (1.0 if g[8] > g[9] else 0.5 if g[8] == g[9] else 0.0) - 1 / (1 + 10 ** ((a - h - edge) / 400))
                    elo[g[6]], elo[g[7]], loss = h + k * miss, a - k * miss, loss + miss**2
                expected.append((round(loss / len(played), 9), k, edge))
        got = sorted((r["rank"], r.loss, r.k_factor, r.home_advantage, r.games) for r in rows if r.league_id == league)
        assert [g[0] for g in got] == [1, 2, 3, 4] and {g[4] for g in got} == {60}
        for (_, loss, k, edge, _), best in zip(got, sorted(expected)):
            assert (k, edge) == best[1:] and loss == pytest.approx(best[0], abs=2e-9)


def test_situational_points_equal_least_squares(spark):
    draw = np.random.default_rng(7)
    games = []
    for i in range(200):
        season, roof = 2020 + i % 4, draw.choice(["Dome", "outdoors", "closed", ""])
        weather = dict(temp=float(draw.integers(20, 80)), wind=None if i % 9 == 0 else float(draw.integers(0, 15)))
        games.append(game(f"g{i}", float(draw.integers(40)) + 5 * (season - 2020), float(draw.integers(40)), season=season, roof=str(roof) or None, div_game=int(draw.integers(2)), **weather))
    rows = {r.factor: r for r in tuning.situational_fit(spark.createDataFrame(games + [game("open", div_game=1)], SCHEDULE)).collect()}
    indoor = [str(g[13]).lower() in ("dome", "closed") for g in games]
    known = {"division": [g[12] for g in games], "roof": indoor, "cold": [not r and g[14] < 40 for r, g in zip(indoor, games)]}
    columns = [np.array(v, float) for v in known.values()] + [np.array([g[1] == s for g in games], float) for s in range(2020, 2024)]
    effects = np.linalg.lstsq(np.stack(columns, axis=1), np.array([g[8] + g[9] for g in games]), rcond=None)[0]
    for (name, has), effect in zip(known.items(), effects):
        assert rows[name].games == sum(has) and rows[name].effect == pytest.approx(effect)
    assert tuple(rows["wind"]) == ("wind", 0, None, -1.0)  # no game was windy


def test_learned_settings_of_no_games(spark):
    none = spark.createDataFrame([game("open")], SCHEDULE)
    assert tuning.elo_tuning(none).count() == 0
    assert [(r.games, r.effect) for r in tuning.situational_fit(none).collect()] == [(0, None)] * 4

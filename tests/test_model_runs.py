"""Model runs on the small tables, recomputed in plain Python from their checked inputs."""

from __future__ import annotations

import math

import pytest

from gridcast.plans import runs


def phi(z: float) -> float:
    return 0.5 * (1 + math.erf(z / math.sqrt(2)))


@pytest.fixture(scope="module")
def inputs(spark, small):
    slate = {r["game_id"]: r for r in runs.week_slate(spark, small).collect()}
    matchup = {r["game_id"]: r for r in runs.matchup_expectation(spark, small).collect()}
    return slate, matchup


def test_normal_probabilities_follow_the_closed_form(spark, small, inputs):
    slate, matchup = inputs
    got = runs.normal_probabilities(spark, small).collect()
    assert {r["game_id"] for r in got} == set(slate)
    for r in got:
        m, s = matchup[r["game_id"]], slate[r["game_id"]]
        h, a = m["proj_home"], m["proj_away"]
        sd = max(1.0, math.sqrt(m["home_std"] ** 2 + m["away_std"] ** 2))
        if s["home_spread"] is None:
            assert r["home_cover_pct"] is None
        else:
            assert r["home_cover_pct"] == pytest.approx(phi((h - a + s["home_spread"]) / sd), abs=1e-6)
            assert r["away_cover_pct"] == pytest.approx(1 - r["home_cover_pct"], abs=1e-12)
        if s["total_line"] is None:
            assert r["under_pct"] is None
        else:
            assert r["under_pct"] == pytest.approx(phi((s["total_line"] - h - a) / sd), abs=1e-6)


def test_epa_margin_model_uses_prior_season_epa(spark, small, inputs):
    slate, _ = inputs
    epa = {(r["league_id"], r["season"], r["team"]): r for r in runs.epa_profiles(spark, small).collect()}
    for r in runs.model_epa_margin(spark, small).collect():
        s = slate[r["game_id"]]
        key = lambda team: (s["league_id"], s["season"] - 1, team)
        h, a = epa.get(key(s["home_team"])), epa.get(key(s["away_team"]))
        ho, hd = (h["off_epa"], h["def_epa"]) if h else (0.0, 0.0)
        ao, ad = (a["off_epa"], a["def_epa"]) if a else (0.0, 0.0)
        margin = 7 * ((ho - ad) - (ao - hd)) + 2.5
        assert r["epa_proj_margin"] == pytest.approx(margin, abs=1e-9)
        assert r["proj_home_score"] == pytest.approx(round((44 + margin) / 2, 2), abs=0.006)


def test_rating_and_market_blends_follow_their_rules(spark, small, inputs):
    slate, matchup = inputs
    lines = {r["game_id"]: r for r in runs.lake(spark, small).rating_games.collect()}
    snap = {
        (r["league_id"], r["target_season"], r["target_week"], r["team"]): r["nfelo"]
        for r in runs.ratings_snapshot(spark, small).collect()
    }
    blended = {r["game_id"]: r for r in runs.rating_blend(spark, small).collect()}
    market = {r["game_id"]: r for r in runs.market_blend(spark, small).collect()}
    assert set(blended) == set(slate) == set(market)
    w = 0.30
    for gid, s in slate.items():
        h, a = matchup[gid]["proj_home"], matchup[gid]["proj_away"]
        g = lines.get(gid)
        line = g["nfelo_home_line_close"] if g else None
        t = s["total_line"] if s["total_line"] is not None else 45.0
        rh = snap.get((s["league_id"], s["season"], s["week"], s["home_team"]), g["starting_nfelo_home"] if g else None)
        ra = snap.get((s["league_id"], s["season"], s["week"], s["away_team"]), g["starting_nfelo_away"] if g else None)
        if line is not None:
            eh, ea = h + w * ((t - line) / 2 - h), a + w * ((t + line) / 2 - a)
        elif rh is not None and ra is not None:
            m = (h - a) + w * ((rh - ra) / 18.5 - (h - a))
            eh, ea = (h + a + m) / 2, (h + a - m) / 2
        else:
            eh, ea = h, a
        assert blended[gid]["nfelo_proj_home"] == pytest.approx(eh, abs=1e-9)
        assert blended[gid]["nfelo_proj_away"] == pytest.approx(ea, abs=1e-9)
        mm = -s["home_spread"] if s["home_spread"] is not None else eh - ea
        mt = s["total_line"] if s["total_line"] is not None else eh + ea
        assert market[gid]["market_proj_home"] == pytest.approx(eh + 0.35 * ((mt + mm) / 2 - eh), abs=1e-9)
        assert market[gid]["market_proj_away"] == pytest.approx(ea + 0.35 * ((mt - mm) / 2 - ea), abs=1e-9)


def test_sampled_probabilities_are_within_two_points_of_the_clipped_normal(spark, small, inputs):
    import numpy as np

    slate, matchup = inputs
    market = {r["game_id"]: r for r in runs.market_blend(spark, small).collect()}
    rng = np.random.default_rng(11)
    for r in runs.sampled_probabilities(spark, small).collect():
        gid = r["game_id"]
        s, m, mk = slate[gid], matchup[gid], market[gid]
        x = np.maximum(mk["market_proj_home"] + max(m["home_std"], 6.0) * rng.standard_normal(1_000_000), 0)
        y = np.maximum(mk["market_proj_away"] + max(m["away_std"], 6.0) * rng.standard_normal(1_000_000), 0)
        assert r["proj_home_score"] == pytest.approx(mk["market_proj_home"], abs=1e-9)
        if s["home_spread"] is not None:
            assert r["home_cover_pct"] == pytest.approx(np.mean(x - y + s["home_spread"] > 0), abs=0.02)
            assert r["away_cover_pct"] == pytest.approx(np.mean(y - x + s["away_spread"] > 0), abs=0.02)
        if s["total_line"] is not None:
            assert r["over_pct"] == pytest.approx(np.mean(x + y > s["total_line"]), abs=0.02)
            assert r["under_pct"] == pytest.approx(np.mean(x + y < s["total_line"]), abs=0.02)

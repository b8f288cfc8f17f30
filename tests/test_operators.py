"""Operators on small rows built here, checked against plain-Python versions of the same rules."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.config import EloConfig, LogisticConfig
from gridcast.functions.columns import clean_code, current_code, normal_cdf, parse_number
from gridcast.functions.dedupe import latest_per_key
from gridcast.operators import features as feat
from gridcast.operators import grading as gr
from gridcast.operators import models as md
from gridcast.operators import odds as od
from gridcast.operators import reports as rp
from gridcast.sources.schemas import schema_of
from gridcast.sources.sinks import union_harmonized, upsert_by_key
from tests.compare import assert_same_rows


def rows_of(spark, schema: StructType, dicts):
    """A DataFrame of `schema` from partial dicts (missing fields are NULL)."""
    return spark.createDataFrame([tuple(d.get(f.name) for f in schema.fields) for d in dicts], schema)


def test_latest_per_key_groups_null_keys_and_breaks_ties_by_order(spark):
    df = spark.createDataFrame(
        [("a", 1, 0, "old"), ("a", 2, 0, "new"), (None, 1, 0, "n1"), (None, 1, 1, "n2"), ("b", 5, 3, "only")],
        "k string, t int, pos int, v string",
    )
    got = latest_per_key(df, ["k"], ["t", "pos"]).select("k", "v").collect()
    assert_same_rows(got, [("a", "new"), (None, "n2"), ("b", "only")])


def test_parse_number_accepts_plain_numbers_only(spark):
    values = [" 12.5 ", "-3", "1e3", ".5", "n/a", "#VALUE!", "1,5O2", "", None, "nan"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [12.5, -3.0, 1000.0, 0.5, None, None, None, None, None, None]


def test_team_codes_are_cleaned_and_relocations_mapped(spark):
    df = spark.createDataFrame([(" oak ",), ("stl",), ("SD",), ("kc",), (None,)], "t string")
    got = [r[0] for r in df.select(current_code(clean_code("t"))).collect()]
    assert got == ["LV", "LA", "LAC", "KC", None]


def test_normal_cdf_matches_erf(spark):
    zs = [-3.0, -1.2, -0.3, 0.0, 0.4, 1.7, 2.9]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(0.5 * (1 + math.erf(z / math.sqrt(2))), abs=2e-7)
    assert got[3] == 0.5


def test_grading_handles_pushes_missing_picks_and_lines(spark):
    sched = rows_of(spark, schema_of("games"), [
        dict(game_id="g1", league_id=1, season=2025, game_type="REG", week=1, home_team="H", away_team="A",
             home_score=24.0, away_score=21.0, spread_line=3.0, total_line=44.5),
        dict(game_id="g2", league_id=1, season=2025, game_type="REG", week=1, home_team="H2", away_team="A2",
             home_score=10.0, away_score=20.0, spread_line=None, total_line=41.0),
        dict(game_id="g3", league_id=1, season=2025, game_type="REG", week=2, home_team="H3", away_team="A3"),
    ])
    log = rows_of(spark, schema_of("pick_log"), [
        dict(prediction_id="r:m:g1", prediction_run_id="r", game_id="g1", league_id=1, season=2025, week=1,
             spread_side="home", total_pick="OVER", proj_home_score=27.0, proj_away_score=20.0, proj_total=47.0),
        dict(prediction_id="r:m:g2", prediction_run_id="r", game_id="g2", league_id=1, season=2025, week=1,
             spread_side=None, total_pick="UNDER", proj_home_score=20.0, proj_away_score=21.0),
        dict(prediction_id="r:m:g3", prediction_run_id="r", game_id="g3", league_id=1, season=2025, week=2,
             spread_side="away", total_pick="OVER"),
    ])
    got = gr.grade_predictions(log.union(log), sched).select(
        "grade_id", "model_id", "actual_winner", "actual_spread_result", "actual_total_result", "spread_correct",
        "total_correct", "spread_push", "total_push", "home_score_error", "total_error",
    ).collect()
    assert_same_rows(got, [
        ("r:m:g1", None, "H", "push", "over", None, True, True, False, 3.0, 2.0),
        ("r:m:g2", None, "A2", None, "under", None, True, None, False, 10.0, 11.0),
    ])


def test_pick_sides_ties_go_home_and_over(spark):
    df = spark.createDataFrame(
        [("p1", "H", "A", 0.5, 0.5, 0.5, 0.5), ("p2", "H", "A", 0.3, 0.7, 0.6, 0.4), ("p3", "H", "A", None, 0.7, None, None)],
        "prediction_id string, home_abbr string, away_abbr string, home_cover_pct double, away_cover_pct double, "
        "over_pct double, under_pct double",
    )
    got = md.pick_sides(df).select("prediction_id", "spread_side", "spread_pick", "spread_confidence", "total_pick",
                                   "total_confidence").collect()
    assert_same_rows(got, [
        ("p1", "home", "H", 0.5, "OVER", 0.5),
        ("p2", "away", "A", 0.7, "OVER", 0.6),
        ("p3", None, None, None, None, None),
    ])


SLATE = "game_id string, h double, a double, hs double, as_ double, home_spread double, away_spread double, total_line double"


def test_sampled_shares_are_close_to_the_exact_clipped_normal(spark):
    slate = spark.createDataFrame(
        [("g1", 24.0, 20.0, 9.0, 11.0, -3.5, 3.5, 44.5), ("g2", 8.0, 30.0, 4.0, 6.0, 10.0, -10.0, None)], SLATE
    )
    got = {r["game_id"]: r for r in md.sampled_probabilities(slate, "h", "a", "hs", "as_").collect()}
    rng = np.random.default_rng(7)
    for gid, h, a, hs, as_, hsp, asp, t in slate.collect():
        hs, as_ = max(hs, 6.0), max(as_, 6.0)
        x = np.maximum(h + hs * rng.standard_normal(2_000_000), 0)
        y = np.maximum(a + as_ * rng.standard_normal(2_000_000), 0)
        assert got[gid]["home_cover_pct"] == pytest.approx(np.mean(x - y + hsp > 0), abs=0.02)
        assert got[gid]["away_cover_pct"] == pytest.approx(np.mean(y - x + asp > 0), abs=0.02)
        if t is None:
            assert got[gid]["over_pct"] is None and got[gid]["under_pct"] is None
        else:
            assert got[gid]["over_pct"] == pytest.approx(np.mean(x + y > t), abs=0.02)
            assert got[gid]["under_pct"] == pytest.approx(np.mean(x + y < t), abs=0.02)


def test_poisson_grid_equals_brute_force(spark):
    slate = spark.createDataFrame([("g1", 23.4, 19.1, 0.0, 0.0, -3.0, 3.0, 44.0), ("g2", 0.2, 31.0, 0.0, 0.0, 13.5, -13.5, 30.5)], SLATE)
    got = {r["game_id"]: r for r in md.poisson_probabilities(slate, "h", "a").collect()}

    def pmf(rate):
        return np.array([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(61)])

    for gid, h, a, _, _, hsp, asp, t in slate.collect():
        ph, pa = pmf(max(h, 0.5)), pmf(max(a, 0.5))
        i, j = np.meshgrid(np.arange(61), np.arange(61), indexing="ij")
        p = np.outer(ph, pa)
        assert got[gid]["home_cover_pct"] == pytest.approx(p[i - j + hsp > 0].sum(), abs=1e-9)
        assert got[gid]["away_cover_pct"] == pytest.approx(p[j - i + asp > 0].sum(), abs=1e-9)
        assert got[gid]["over_pct"] == pytest.approx(p[i + j > t].sum(), abs=1e-9)
        assert got[gid]["under_pct"] == pytest.approx(p[i + j < t].sum(), abs=1e-9)


def test_elo_replay_matches_a_plain_loop(spark):
    games = [
        ("2024_01_A_B", 1, "2024-09-08", 1, "B", "A", 20.0, 17.0),
        ("2024_01_C_D", 1, "2024-09-08", 1, "D", "C", 10.0, 10.0),
        ("2024_02_B_C", 1, "2024-09-15", 2, "C", "B", 7.0, 31.0),
        ("2025_01_D_A", 1, "2025-09-07", 1, "A", "D", 24.0, 3.0),
        ("2024_01_X_Y", 2, "2024-09-08", 1, "Y", "X", 3.0, 9.0),
        ("2024_02_X_Y", 2, "2024-09-15", 2, "Y", "X", None, None),
    ]
    df = spark.createDataFrame(
        [(g, l, d, w, h, a, hs, as_, "REG") for g, l, d, w, h, a, hs, as_ in games],
        "game_id string, league_id bigint, gameday string, week bigint, home_team string, away_team string, "
        "home_score double, away_score double, game_type string",
    )
    cfg = EloConfig()
    expected = []
    for league in (1, 2):
        r, n = {}, {}
        for g, l, d, w, h, a, hs, as_ in sorted(games, key=lambda x: (x[2], x[3], x[0])):
            if l != league or hs is None:
                continue
            rh, ra = r.get(h, 1500.0), r.get(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh - 48) / 400))
            s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
            r[h], r[a] = rh + 20 * (s - e), ra - 20 * (s - e)
            n[h], n[a] = n.get(h, 0) + 1, n.get(a, 0) + 1
        expected += [(league, t, float(np.round(v, 1)), n[t]) for t, v in r.items()]
    got = feat.elo_ratings(df, cfg).collect()
    assert_same_rows(got, expected)


def test_logistic_fit_matches_numpy_descent(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 2))
    y = (x[:, 0] + 0.3 * rng.normal(size=40) > 0).astype(int)
    rows = [(1, "total", f"g{i:03d}", [float(v) for v in x[i]], int(y[i])) for i in range(40)]
    rows += [(2, "total", f"h{i:03d}", [1.0, 0.0], 1) for i in range(5)]
    df = spark.createDataFrame(rows, "league_id bigint, market string, game_id string, features array<double>, label int")
    got = feat.logistic_fit(df, LogisticConfig()).collect()
    assert len(got) == 1 and got[0]["league_id"] == 1 and got[0]["rows"] == 40
    w = np.zeros(2)
    for _ in range(400):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 0.1 * (x.T @ (p - y) / 40 + 0.01 * w)
    assert got[0]["weights"] == pytest.approx(list(w), abs=1e-9)


def test_union_harmonized_widens_conflicts_to_text(spark):
    a = spark.createDataFrame([("g", 1.0, 0.5)], "game_id string, play_id double, wp double")
    b = spark.createDataFrame([("h", "7")], "game_id string, play_id string")
    out = union_harmonized([a, b])
    assert dict(out.dtypes) == {"game_id": "string", "play_id": "string", "wp": "double"}
    assert_same_rows(out.collect(), [("g", "1.0", 0.5), ("h", "7", None)])
    with pytest.raises(ValueError):
        union_harmonized([])


def test_upsert_replaces_whole_rows_null_safe_and_is_idempotent(spark):
    existing = spark.createDataFrame([("g1", 1.0, 1), (None, 2.0, 1), ("g2", 3.0, 1)], "game_id string, line double, t int")
    incoming = spark.createDataFrame([("g1", 9.0, 2), ("g1", 8.0, 3), (None, 7.0, 2)], "game_id string, line double, t int")
    once = upsert_by_key(existing, incoming, ["game_id"], ["t"])
    expected = [("g1", 8.0, 3), (None, 7.0, 2), ("g2", 3.0, 1)]
    assert_same_rows(once.collect(), expected)
    assert_same_rows(upsert_by_key(once, incoming, ["game_id"], ["t"]).collect(), expected)


def test_kickoff_local_time_honours_daylight_saving(spark):
    feed = spark.createDataFrame(
        [("e1", "2026-10-04T17:00:00Z"), ("e2", "2026-11-08T18:00:00+00:00"), ("e3", None), ("e4", "soon")],
        "id string, commence_time string",
    ).withColumn("fetched_at", F.lit(datetime(2026, 10, 1)))
    got = od.kickoff_local_time(feed).select("id", F.col("local_date").cast("string"), "kickoff_et").collect()
    assert_same_rows(got, [("e1", "2026-10-04", "2026-10-04 13:00"), ("e2", "2026-11-08", "2026-11-08 13:00"),
                           ("e3", None, None), ("e4", None, None)])


def test_localize_timestamp_rules(spark):
    df = spark.createDataFrame(
        [("2026-10-04",), ("2026-10-04 13:00",), ("2026-10-04T20:00:00+00:00",), ("2026-10-04 09:15:00",), ("",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(rp.localize_timestamp(F.col("t"))).collect()]
    assert got == ["2026-10-04_00_00", "2026-10-04_10_00", "2026-10-04_13_00", "2026-10-04_09_15", "—", "—"]


def test_ensemble_renormalizes_over_present_values(spark):
    picks = spark.createDataFrame(
        [("g", "monte_carlo", 0.6, 0.4, 0.5, 0.5, 20.0, 24.0, "H", "A"),
         ("g", "elo", None, None, 0.7, 0.3, 22.0, 26.0, "H", "A"),
         ("g", "ensemble", 0.9, 0.1, 0.9, 0.1, 1.0, 1.0, "H", "A")],
        "game_id string, model_id string, home_cover_pct double, away_cover_pct double, over_pct double, "
        "under_pct double, proj_away_score double, proj_home_score double, home_abbr string, away_abbr string",
    )
    r = md.model_ensemble(picks, group=("game_id",)).collect()[0]
    assert r["home_cover_pct"] == pytest.approx(0.6)
    assert r["over_pct"] == pytest.approx((0.3 * 0.5 + 0.1 * 0.7) / 0.4, abs=1e-4)
    assert r["proj_home_score"] == pytest.approx(round((0.3 * 24 + 0.1 * 26) / 0.4, 2))
    assert r["ensemble_models"] == "elo,monte_carlo"
    assert r["spread_side"] == "home"

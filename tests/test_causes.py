"""Root causes of missed picks on made-up misses, with the weights worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.operators import rca

COLUMNS = (
    "rca_id string, miss_types string, stage_pbp_home double, stage_pbp_away double, stage_nfelo_home double, stage_nfelo_away double, "
    "stage_market_home double, stage_market_away double, proj_home_score double, proj_away_score double, actual_home_score double, "
    "actual_away_score double, rca_home_games bigint, rca_away_games bigint, game_home_turnovers bigint, game_away_turnovers bigint, "
    "home_pf_swing double, away_pf_swing double"
)
ROWS = [
    # The last row has no rating or market stage to compare with. Margins of the first: 4, 6 and 5.6 by stage, 10 in the end; totals 44, 46 and 45.6, and 30 in the end.
    ("both", "spread,total", 24.0, 20.0, 26.0, 20.0, 25.6, 20.0, 25.6, 20.0, 20.0, 10.0, 8, 9, 1, 3, 0.99, -1.5),
    ("spread", "spread", 24.0, 20.0, 24.0, 20.5, 24.0, 20.5, 24.0, 20.5, 20.0, 16.0, 3, 9, None, None, None, None),
    ("none", "total", 20.0, 20.0, None, None, None, None, None, None, 20.0, 10.0, 4, 4, 2, 2, 0.0, 0.0),
]


def test_causes_fire_and_rank_by_weight(spark):
    rows = {r.rca_id: r for r in rca.rank_causes(spark.createDataFrame(ROWS, COLUMNS)).collect()}
    got = {key: [(c.label, c.weight) for c in r.causes] for key, r in rows.items()}
    assert got == {
        "both": [
            ("score_projection_error", 15.6), ("pbp_profile_miss", 6.0), ("turnover_variance", 3.0),
            ("nfelo_adjustment", 2.0), ("nfelo_adjustment", 2.0), ("single_game_profile_swing", 1.5),
        ],
        "spread": [("low_profile_sample", 4.0), ("nfelo_adjustment", 0.5), ("pbp_profile_miss", 0.0)],
        "none": [("score_projection_error", None)],
    }
    assert {k: r.primary_cause for k, r in rows.items() if k != "none"} == {"both": "score_projection_error", "spread": "low_profile_sample"}
    assert rows["both"].causes[3].detail == "Rating blend moved the margin from 4.0 to 6.0"


def test_stored_causes_are_listed_and_told(spark):
    summary = '[{"label":"a","detail":"first","weight":2.5},{"label":"b","detail":"second","weight":1.0}]'
    rows = [("r1", summary), ("r2", None), ("r3", "not json"), ("r4", "[]"), ("r5", '{"label":"a"}')]
    frame = spark.createDataFrame(rows, "rca_id string, cause_summary string").selectExpr(
        "*", "'g' as grade_id", "'m' as game_id", "'a' as primary_cause", "'AWY' as away_abbr", "'HOM' as home_abbr", "3L as week", "2025L as season",
        "'spread,total' as miss_types", "20.25D as proj_away_score", "24D as proj_home_score", "10D as actual_away_score", "31D as actual_home_score",
    )
    causes = rca.explode_causes(frame).orderBy("cause_rank").collect()
    assert [(c.rca_id, c.cause_rank, c.label, c.detail, c.weight) for c in causes] == [("r1", 1, "a", "first", 2.5), ("r1", 2, "b", "second", 1.0)]
    told = rca.miss_narratives(frame).where(F.col("rca_id") == "r1").first().narrative.split("\n")
    assert told[0] == "AWY @ HOM, week 3 of 2025: missed spread and total"
    assert told[1].endswith("final AWY 10 - HOM 31")
    assert told[2:] == ["Top causes:", "1. a (2.50): first", "2. b (1.00): second"]

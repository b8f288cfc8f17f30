"""Each standard run equals its DuckDB statement over the same landing tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gridcast.plans import oracle, runs
from tests.compare import assert_same_rows

STATEMENTS = oracle.statements()

# Runs built on the latest delivery of each play. The odd-rows copy repeats plays with equal
# delivery times but different values, where either copy is a right answer, so on that copy these
# runs are compared on their keys and row counts only (player roles, whose rows depend on the
# chosen copy, are not compared there).
PLAY_TIE_KEYS = {
    "load_plays": ("game_id", "play_id"),
    "game_results": ("game_id",),
    "game_signals": ("game_id",),
    "epa_profiles": ("league_id", "season", "team"),
    "scoring_profiles": ("league_id", "season", "team"),
    "shrunk_profiles": ("league_id", "season", "team"),
    "player_roles": (),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def folders(small, data_dir):
    out = [small]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_run_matches_statement(spark, folders, name):
    for folder in folders:
        rel = _duck(folder).sql(STATEMENTS[name])
        cols = rel.columns
        if name in PLAY_TIE_KEYS and os.path.basename(folder) == "odd":
            cols = list(PLAY_TIE_KEYS[name])
            if not cols:
                continue
            rel = rel.select(*cols)
        expected = rel.fetchall()
        got = getattr(runs, name)(spark, folder).select(*cols).collect()
        assert_same_rows(got, expected, f"{name} on {os.path.basename(folder)}")

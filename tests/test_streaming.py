"""Streams end where the batch operators end, whatever the batch order, and survive restarts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from gridcast.plans import runs
from gridcast.streaming.feed_odds import run_feed_stream
from gridcast.streaming.plays import run_plays_stream
from tests.compare import assert_same_rows

ODDS_COLS = ["game_id", "spread_line", "total_line", "home_moneyline", "away_moneyline", "bookmaker"]


def test_feed_stream_in_any_order_equals_batch_and_restarts_cleanly(spark, small, tmp_path):
    lk = runs.lake(spark, small)
    feed = spark.read.parquet(f"{small}/odds_feed.parquet")
    # Later snapshots arrive first: the newest half of the rows lands in the first file.
    cut = feed.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    src = tmp_path / "feed"
    feed.where(F.col("fetched_at") >= cut).coalesce(1).write.parquet(str(src / "a"))
    feed.where(F.col("fetched_at") < cut).coalesce(1).write.parquet(str(src / "b"))
    table, ckpt = str(tmp_path / "odds"), str(tmp_path / "ckpt")
    first = run_feed_stream(spark, f"{src}/*/*.parquet", lk.schedule, lk.name_map, table, ckpt, max_files_per_trigger=1)
    expected = runs.flatten_feed_odds(spark, small).select(*ODDS_COLS).collect()
    assert_same_rows(first.select(*ODDS_COLS).collect(), expected, "stream")
    again = run_feed_stream(spark, f"{src}/*/*.parquet", lk.schedule, lk.name_map, table, ckpt)
    assert_same_rows(again.select(*ODDS_COLS).collect(), expected, "restart")


def test_incremental_play_load_equals_batch_load(spark, small, tmp_path):
    lk = runs.lake(spark, small)
    plays = spark.read.parquet(f"{small}/plays.parquet")
    src = tmp_path / "plays"
    # Deliveries split by arrival time, so late copies come in a later file.
    cut = plays.agg(F.percentile_approx("ingested_at", 0.7)).first()[0]
    plays.where(F.col("ingested_at") < cut).coalesce(1).write.parquet(str(src / "a"))
    plays.where(F.col("ingested_at") >= cut).coalesce(1).write.parquet(str(src / "b"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    cols = ["game_id", "play_id", "season", "week", "game_type", "epa"]
    out = run_plays_stream(spark, f"{src}/*/*.parquet", lk.schedule, table, ckpt, max_files_per_trigger=1)
    assert set(lk.plays.columns) <= set(out.columns) | {"_source_file"}
    expected = runs.load_plays(spark, small).select(*cols).collect()
    assert_same_rows(out.select(*cols).collect(), expected, "stream")
    again = run_plays_stream(spark, f"{src}/*/*.parquet", lk.schedule, table, ckpt)
    assert_same_rows(again.select(*cols).collect(), expected, "restart")


def test_waiting_play_files_make_one_batch_written_once(spark, small, tmp_path):
    lk = runs.lake(spark, small)
    plays = spark.read.parquet(f"{small}/plays.parquet").where("season_type = 'REG'").limit(303)
    plays.repartition(101).write.parquet(str(tmp_path / "plays"))
    assert len(list((tmp_path / "plays").glob("*.parquet"))) > 100
    shared = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(shared.glob("rdd-*"))
    run_plays_stream(spark, f"{tmp_path}/plays/*.parquet", lk.schedule, str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert [p.name for p in (tmp_path / "ckpt" / "commits").iterdir() if p.name.isdigit()] == ["0"]
    assert set(shared.glob("rdd-*")) == before  # no second copy of the rows


def test_newest_plays_are_picked_where_they_are_read(spark):
    """Newer, equally new and equal copies, and unknown keys and times, leave one row each, as grouping all rows does."""
    from gridcast.functions.dedupe import latest_in_place, latest_per_key

    rows = [
        ("g", 1.0, 1, "old"), ("g", 1.0, 2, "new"), ("g", 2.0, 3, "same"), ("g", 2.0, 3, "same"), ("g", 2.0, 1, "old"), ("g", 3.0, 1, "only"),
        ("g", None, 1, "old"), ("g", None, 2, "new"), (None, 1.0, None, "undated"), (None, 1.0, 1, "dated"), ("h", 1.0, None, "same"), ("h", 1.0, None, "same"),
    ]
    plays = spark.createDataFrame(rows, "game_id string, play_id double, ingested_at long, desc string")
    picked = latest_in_place(plays, ["game_id", "play_id"], ["ingested_at"])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    once = plan.partition("Union")[2].partition("LeftAnti")[0]  # what is done with rows that are the newest alone
    assert "BroadcastHashJoin" in once and "Exchange" not in once and "Aggregate" not in once
    assert_same_rows(picked.collect(), latest_per_key(plays, ["game_id", "play_id"], ["ingested_at"]).select(*plays.columns).collect(), "newest")


def test_merging_rows_again_or_none_leaves_the_table(spark, tmp_path):
    from gridcast.sources.sinks import merge_partitions

    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(i, i % 3, 2025, i % 40 if i else None, i) for i in range(120)], "id long, at long, season int, week int, n long")
    merge_partitions(table, rows.limit(0), ["id"], ["at"], large=True)
    assert not (tmp_path / "table").exists()
    for part in (rows, rows, rows.limit(0), rows.where("week = 7")):
        merge_partitions(table, part, ["id"], ["at"], large=True)
        assert sorted(r.n for r in spark.read.parquet(table).collect()) == list(range(120))

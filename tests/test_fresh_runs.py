"""Runs read what has been delivered, whatever ran before and whatever the session's time zone is."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridcast.operators.odds import kickoff_local_time
from gridcast.operators.reports import confidence_calibration, localize_timestamp
from gridcast.plans import runs
from gridcast.plans.tables import Lake


def test_a_new_delivery_is_seen(spark, small, tmp_path):
    games = spark.read.parquet(os.path.join(small, "games.parquet"))
    first, folder = games.where("week <= 2"), str(tmp_path)
    first.write.parquet(f"{folder}/games.parquet")
    before = runs.ingest_schedule(spark, folder).count()
    games.where("week > 2").write.mode("append").parquet(f"{folder}/games.parquet")
    assert runs.ingest_schedule(spark, folder).count() > before


def test_model_inputs_build_only_what_is_asked_for(spark, small):
    lake = Lake(spark, small)
    lake.model_inputs().profiles
    assert not {"epa", "elo", "weights"} & set(vars(lake))


def test_local_times_in_any_session_zone(spark):
    feed = spark.createDataFrame([("e", "2026-10-04T17:00:00Z", None)], "id string, commence_time string, fetched_at timestamp")
    texts = spark.createDataFrame([("2026-10-04T17:00:00Z",), ("2026-10-04 13:00",), ("2026-10-04",), ("soon",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert kickoff_local_time(feed).first()["kickoff_et"] == "2026-10-04 13:00"
            assert [r[0] for r in texts.select(localize_timestamp(F.col("t"))).collect()] == ["2026-10-04_10_00", "2026-10-04_10_00", "2026-10-04_00_00", "soon"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_confidences_on_an_edge_belong_to_the_bucket_above(spark):
    rows = [("m", True, c, None, None) for c in (0.55, 0.6, 0.7, 0.6999)]
    grades = spark.createDataFrame(rows, "model_id string, spread_correct boolean, spread_confidence double, total_correct boolean, total_confidence double")
    got = {r.bucket: r.picks for r in confidence_calibration(grades).collect()}
    assert got == {0.55: 1, 0.6: 1, 0.65: 1, 0.7: 1}

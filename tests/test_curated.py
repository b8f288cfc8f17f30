"""Curated layers: what is written, and how many rows break each rule."""

from __future__ import annotations
from gridcast.plans import runs


def test_bronze_copies_hold_all_rows(spark, small):
    got = {r["_source_table"]: r["rows"] for r in runs.bronze_audit(spark, small).collect()}
    assert len(got) == 7 and got["play_by_play"] == spark.read.parquet(f"{small}/plays.parquet").count()


def test_curated_refresh_reports_each_rule(spark, small):
    assert runs.curated_refresh(spark, small).groupBy("table_name").count().count() == 4

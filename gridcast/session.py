"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every gridcast job relies on: UTC session time (landing timestamps are UTC instants),
# adaptive execution for skewed leagues, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gridcast", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with gridcast's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A cluster names one folder that every executor can reach; jobs cut long lineages and keep
    their written tables and streaming progress there. The setting is read from the session. Only a
    local-mode session (one machine, so its own disk is shared by all tasks) without the setting
    gets a fresh folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="gridcast-"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or `fallback` only when none is configured (tests)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        value = fallback
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet to the shared checkpoint folder and read back.

    A lost executor then costs no recomputation, later plans start from the files and read only the
    columns they use, and Spark knows the table's size when it plans joins.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

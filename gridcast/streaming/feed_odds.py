"""Keep the latest wide odds row per game from a stream of betting-feed snapshots.

Each micro-batch of feed rows is matched to scheduled games and flattened with the same
operators as the batch ingest, then merged into the stored odds table: for every game the row with
the greatest `(fetched_at, id)` wins, whichever batch it came in. Only the weeks that a batch touches
are rewritten. Replaying a batch after a restart changes nothing, and the stream's checkpoint
records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.dedupe import FILE_PATH, ROW_INDEX
from gridcast.operators import odds as od
from gridcast.session import checkpoint_dir
from gridcast.sources.landing import conform
from gridcast.sources.schemas import schema_of
from gridcast.sources.sinks import merge_partitions


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Feed snapshot files under `path` (a folder or a glob) as a stream with the declared schema."""
    raw = (
        spark.readStream.schema(schema_of("odds_feed"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
    return raw.withColumn(FILE_PATH, F.col("_metadata.file_path"))


def merge_batch(table: str, batch: DataFrame, schedule: DataFrame, name_map: DataFrame,
                preferred: str = "draftkings") -> None:
    """Merge one micro-batch: the stored row of a game stays unless the batch has a later one."""
    # Matching tells feed rows apart by (file, position); a batch numbers its rows once and keeps
    # them, so both sides of the match see the same numbers.
    feed = conform(batch, schema_of("odds_feed"), keep_extra=(FILE_PATH,)).withColumn(
        ROW_INDEX, F.monotonically_increasing_id()
    ).persist()
    matched = od.match_feed_games(feed, schedule, name_map)
    rows = od.flatten_feed_odds(matched, schedule, preferred, order=("fetched_at", "id"), carry=("id",)).persist()
    merge_partitions(table, rows, ["game_id"], ["fetched_at", "id"])
    rows.unpersist()
    feed.unpersist()


def run_feed_stream(
    spark: SparkSession,
    feed_path: str,
    schedule: DataFrame,
    name_map: DataFrame,
    table: str,
    checkpoint: str,
    preferred: str = "draftkings",
    max_files_per_trigger: int = 100,
) -> DataFrame:
    """Consume every available feed file, merging batch by batch into `table`; return the odds table.

    `checkpoint` keeps the stream's progress: a rerun with the same checkpoint and table resumes
    after the last committed batch.
    """
    checkpoint_dir(spark)
    query = (
        feed_stream(spark, feed_path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _: merge_batch(table, df, schedule, name_map, preferred))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)

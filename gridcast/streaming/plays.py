"""Load arriving play-by-play files incrementally into a play table partitioned by season and week.

Each micro-batch is cleaned like the batch load (no preseason, counted games only, game type from
the schedule) and merged into only the weeks it touches, where the latest delivery of each
`(game_id, play_id)` stays. A play that arrives weeks late therefore lands in its own week, and
replaying a batch after a restart leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import COUNTED_GAME_TYPES
from gridcast.session import checkpoint_dir
from gridcast.sources.landing import conform
from gridcast.sources.schemas import schema_of
from gridcast.sources.sinks import merge_partitions


def clean_batch(batch: DataFrame, schedule: DataFrame) -> DataFrame:
    """Batch rows of counted games without preseason, with all stored columns and the game type."""
    df = conform(batch, schema_of("plays"), keep_extra=()).where(F.col("season_type") != "PRE")
    types = schedule.where(F.col("game_type").isin(list(COUNTED_GAME_TYPES))).select("game_id", "game_type")
    return df.join(types, "game_id", "inner")


def run_plays_stream(
    spark: SparkSession, plays_path: str, schedule: DataFrame, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume every available play file into `table`; return the table. Restartable from `checkpoint`.

    All waiting files make one batch, so that each week is written once however many there are;
    `max_files_per_trigger` splits them into batches that are committed one by one.
    """
    checkpoint_dir(spark)
    reader = spark.readStream.schema(schema_of("plays"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(plays_path)

    def merge(batch: DataFrame, _: int) -> None:
        merge_partitions(table, clean_batch(batch, schedule), ["game_id", "play_id"], ["ingested_at"], large=True)

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(table)

"""Table sinks on plain Parquet: versioned overwrite, append, upsert, season swaps and deletes.

Parquet has no transactional MERGE or DELETE, so every rewrite goes to a new version folder
(`_v000001`, `_v000002`, ...) under the table folder and becomes visible only once Spark has
committed it (its `_SUCCESS` marker). Readers always take the newest committed version, so a plan
that reads a table can safely write the table's next version. Appends add files to the current
version through Spark's commit protocol. A table partitioned by season can also get a new version
of one season alone (`_p000003/season=2026`), which takes the place of that season in older versions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridcast.functions.dedupe import latest_in_place, latest_per_key

# Partitions whose files one task keeps open at once: more than there are seasons since 1999.
OPEN_PARTITIONS = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks put each row straight into the file of its partition.

    By default Spark sorts all rows of a task by partition before it writes the first, so wide rows spill.
    A task that meets `OPEN_PARTITIONS` of them sorts the rest of its rows after all.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- file system ---------------------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _versions(self, name: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("_v"):
                done_fs, done = self._fs_path(f"{self.root}/{name}/{n}/_SUCCESS")
                if done_fs.exists(done):
                    out.append(n)
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self._versions(name)
        return f"{self.root}/{name}/{v[-1]}" if v else None

    def _next_path(self, name: str) -> str:
        fs, p = self._fs_path(f"{self.root}/{name}")
        taken = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        nums = [int(n[2:]) for n in taken if n[:2] in ("_v", "_p") and n[2:].isdigit()]
        return f"{self.root}/{name}/_v{(max(nums) + 1 if nums else 1):06d}"

    def _folders(self, path: str, prefix: str) -> list[str]:
        fs, p = self._fs_path(path)
        names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix))

    def season_parts(self, name: str) -> dict[str, str]:
        """The newest folder of each season, if a season was replaced since the table was last written whole."""
        whole = self.current_path(name)
        if whole is None:
            return {}
        newer = [n for n in self._folders(f"{self.root}/{name}", "_p") if n[2:] > whole[-6:]]
        parts = {}
        for folder in newer:
            for part in self._folders(f"{self.root}/{name}/{folder}", "season="):
                fs, done = self._fs_path(f"{self.root}/{name}/{folder}/{part}/_SUCCESS")
                if fs.exists(done):
                    parts[part] = f"{self.root}/{name}/{folder}/{part}"
        return {part: f"{whole}/{part}" for part in self._folders(whole, "season=")} | parts if parts else {}

    # --- reads and writes ----------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        path = self.current_path(name)
        if path is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        folders: dict[str, list[str]] = {}
        for part in self.season_parts(name).values():
            folders.setdefault(part.rpartition("/")[0], []).append(part)
        reader = self.spark.read.option("mergeSchema", "true")
        if not folders:
            return reader.parquet(path)
        versions = [reader.option("basePath", folder).parquet(*parts) for folder, parts in folders.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), versions)

    def ensure(self, name: str, schema: StructType | str) -> DataFrame:
        """The table, created empty if it is missing, with every column of `schema`.

        Columns that it lacks are added and NULL in stored rows; rows and other columns stay as they are.
        """
        empty = self.spark.createDataFrame([], schema)
        current = self.read(name)
        if current is None:
            return self.overwrite(name, empty)
        names = {c.lower() for c in current.columns}
        if any(c.lower() not in names for c in empty.columns):
            # A file without rows brings the columns into the merged schema.
            added = [f for f in empty.schema if f.name.lower() not in names]
            full = StructType([*current.schema, *added])
            self.spark.createDataFrame([], full).coalesce(1).write.mode("append").parquet(self.current_path(name))
            current = self.read(name)
        return current

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as the table's next version (data and schema replaced); return it read back."""
        path = self._next_path(name)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        with unsorted_writes(df.sparkSession):
            w.parquet(path)
        return self.spark.read.parquet(path)

    def overwrite_season(self, name: str, season: int, rows: DataFrame) -> None:
        """Replace one season of a table partitioned by season; the files of other seasons are neither read nor written."""
        path = self._next_path(name).replace("/_v", "/_p")
        rows.drop("season").write.mode("errorifexists").parquet(f"{path}/season={season}")

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table or adding new columns as needed; empty input does nothing.

        The rows are kept while the emptiness check and the write both read them, so their plan
        runs once.
        """
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if df.isEmpty():
                return
            path = self.current_path(name)
            if path is None:
                self.overwrite(name, df, partition_by)
                return
            w = df.write.mode("append")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)
        finally:
            df.unpersist()

    def upsert(self, name: str, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
        """Incoming rows replace whole stored rows with equal keys (compared null-safe)."""
        existing = self.read(name)
        merged = upsert_by_key(existing, incoming, keys, order)
        return self.overwrite(name, merged)

    def replace_season(self, name: str, incoming: DataFrame, season: int, key: str = "game_id") -> DataFrame:
        existing = self.read(name)
        return self.overwrite(name, replace_season(existing, incoming, season, key))

    def delete_season(self, names: Sequence[str], season: int) -> DataFrame:
        """Remove one season from each table; report rows before, deleted and after."""
        rows = []
        for name in names:
            df = self.read(name)
            if df is None:
                rows.append((name, 0, 0, 0))
                continue
            before = df.count()
            deleted = df.where(F.col("season") == season).count()
            kept = df.where(~F.col("season").eqNullSafe(F.lit(season)))
            after = self.overwrite(name, kept).count()
            rows.append((name, before, deleted, after))
        return self.spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
        )


def write_by_season(df: DataFrame, path: str) -> None:
    """Write a table partitioned by `season` (a NULL season gets its own partition)."""
    df.write.mode("overwrite").partitionBy("season").parquet(path)


def replace_season_partition(
    spark: SparkSession, path: str, incoming: DataFrame, season: int, key: str = "game_id",
    order: Sequence[Column | str] = ("ingested_at",), schema: StructType | None = None,
) -> DataFrame:
    """Swap one season of a season-partitioned table and return the whole table.

    Incoming rows of `season` are cast to the stored types, reduced to the last row per `key`
    (greatest `order`), and written over that season's partition alone; a delivery without rows
    leaves the season empty. A season that still holds an incoming key is rewritten without it. Other
    files stay untouched, and rerunning with the same incoming rows gives the same table. Partition
    folders do not record the type of `season`; pass the table's `schema` to keep it exactly.
    """
    schema = schema or spark.read.parquet(path).schema
    inc = latest_per_key(incoming.where(F.col("season") == F.lit(season)), [key], list(order))
    inc = inc.select(*[
        (F.col(f.name) if f.name in inc.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])
    inc.drop("season").write.mode("overwrite").parquet(f"{path}/season={season}")
    table = spark.read.schema(schema).parquet(path)
    ours = F.col("season").eqNullSafe(F.lit(season))
    keys = table.where(ours).select(key)
    moved = table.where(~ours).join(keys, key, "left_semi").select("season").distinct().collect()
    for row in moved:
        rest = table.where(F.col("season").eqNullSafe(F.lit(row["season"]))).join(keys, key, "left_anti").checkpoint()
        folder = "__HIVE_DEFAULT_PARTITION__" if row["season"] is None else row["season"]
        rest.drop("season").write.mode("overwrite").parquet(f"{path}/season={folder}")
    return spark.read.schema(schema).parquet(path)


def merge_partitions(
    path: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str], partition_by: Sequence[str] = ("season", "week"), large: bool = False
) -> None:
    """Merge `rows` into a partitioned table: the row with the greatest `order` stays for each key.

    Only the partitions that `rows` touch are read and rewritten, spread over as many tasks as their size
    asks for. A key must always belong to the same partition. Merging the same rows again changes nothing.
    `rows` are read twice, first for their partitions alone; persist them if they are costly to make. With
    `large`, for many wide rows, they are read again to find equal keys, which spares sorting them all.
    """
    spark = rows.sparkSession
    part = F.format_string("/".join(["%s"] * len(partition_by)), *partition_by)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    held = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    found = rows.select(*partition_by)
    found = found.distinct() if held else found.limit(1)  # a new table has no partitions to merge with
    touched = [r[0] for r in found.select(part).collect()]  # as many as there are weeks at most
    if touched:
        both = rows
        if held:
            both = spark.read.parquet(path).where(part.isin(touched)).select(*rows.columns).unionByName(rows)
        # A dynamic overwrite replaces partitions when all tasks are done, so the plan may read what it replaces.
        merged = (latest_in_place if large else latest_per_key)(both, keys, order)
        writer = merged.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        with unsorted_writes(spark):
            writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def upsert_by_key(
    existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Existing rows whose key is not incoming, plus incoming deduplicated to the last row per key."""
    latest = latest_per_key(incoming, keys, order)
    latest = latest.select(*incoming.columns)
    if existing is None:
        return latest
    cond = None
    for k in keys:
        c = existing[k].eqNullSafe(latest[k])
        cond = c if cond is None else cond & c
    kept = existing.join(latest.select(*keys), cond, "left_anti")
    return kept.unionByName(latest, allowMissingColumns=True)


def replace_season(existing: DataFrame, incoming: DataFrame, season: int, key: str = "game_id") -> DataFrame:
    """Swap one season: stored rows of other seasons (NULL kept) plus incoming, incoming winning per key.

    Incoming columns are cast to the stored types.
    """
    types = dict(existing.dtypes)
    inc = incoming.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in incoming.columns]
    ).withColumn("_incoming", F.lit(1))
    keep = existing.where(~F.col("season").eqNullSafe(F.lit(season))).withColumn("_incoming", F.lit(0))
    both = keep.unionByName(inc, allowMissingColumns=True)
    return latest_per_key(both, [key], ["_incoming"]).select(*existing.columns)


def union_harmonized(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name; missing columns are NULL; a column whose types differ becomes text everywhere."""
    if not frames:
        raise ValueError("union_harmonized needs at least one input")
    types: dict[str, set] = {}
    order: list[str] = []
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                types[field.name] = set()
                order.append(field.name)
            types[field.name].add(field.dataType.simpleString())
    conflicted = {c for c, t in types.items() if len(t) > 1}
    out = None
    for f in frames:
        g = f.select(*[F.col(c).cast(StringType()).alias(c) if c in conflicted else F.col(c) for c in f.columns])
        out = g if out is None else out.unionByName(g, allowMissingColumns=True)
    return out.select(*order)

"""Keep-the-latest deduplication with an explicit order.

Spark rows have no inherent order, so "the last row" is always defined by order columns ending in
the file position of the row. The latest row per key is found by a grouped aggregate: Spark
combines map-side first, so a key that holds a large share of the rows is reduced inside each input
task before the shuffle instead of landing whole in one task as a window partition would.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import stored

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"


def file_order(df: DataFrame) -> DataFrame:
    """Attach the source file path and row position (parquet row index) of each row."""
    return df.withColumns(
        {FILE_PATH: F.col("_metadata.file_path"), ROW_INDEX: F.col("_metadata.row_index")}
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple (NULLs lowest).

    NULL key values form their own group, like any other value. `keep` lists the columns to
    return besides the keys (all other columns by default).

    When `order` ends with the file position of each row (so it is unique within a key), the winner
    of each key is found from the key and order columns alone and the rows are then kept by a
    semi-join on those values. Only the narrow columns are aggregated and the wide rows are never
    packed into one value, so a query that needs a few columns reads only those from the files.
    Otherwise the whole row is carried through `max_by`.
    """
    keys = list(keys)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    names = [o for o in order if isinstance(o, str)]
    if len(names) == len(order) and names[-2:] == [FILE_PATH, ROW_INDEX]:
        return _latest_by_semi_join(df, keys, names, keep)
    order_struct = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*keep), order_struct).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in keep])


def drop_older_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `keys`, like `latest_per_key`, for large tables where few keys repeat.

    The repeated keys are found from the key and order columns alone and stored. All rows then pass by
    them in place: while the stored keys are small enough to be sent to every task, no row is shuffled.
    """
    newest = F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]))
    repeated = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(newest.alias("_newest"), F.count(F.lit(1)).alias("_copies"))
    repeated = stored(repeated.where("_copies > 1"))
    same = [df[k].eqNullSafe(repeated[f"_k{i}"]) for i, k in enumerate(keys)]
    last = [F.col(o).eqNullSafe(F.col("_newest")[f"_o{i}"]) for i, o in enumerate(order)]
    kept = F.col("_copies").isNull() | reduce(Column.__and__, last)
    return df.join(repeated, same, "left").where(kept).select(*df.columns)


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` that have their `keys` to themselves, and those that share them with others.

    For large tables where few keys repeat: only the second part has to be brought together by key. The
    repeated keys are found from the key columns alone and stored, so that while they are small enough to be
    sent to every task, neither part is shuffled.
    """
    repeated = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = stored(repeated.where("_copies > 1").drop("_copies"))
    same = [df[k].eqNullSafe(repeated[f"_k{i}"]) for i, k in enumerate(keys)]
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def latest_in_place(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `keys`, like `latest_per_key`, for large tables of wide rows.

    Older copies are dropped where they are read. Only rows that are equally new are then grouped by key, so
    that tasks do not sort all their rows.
    """
    once, tied = split_repeated(drop_older_copies(df, keys, order), keys)
    return once.unionByName(latest_per_key(tied, keys, order))


def _latest_by_semi_join(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)])).alias("_b"))
    best = best.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col("_b")[f"_o{i}"].alias(f"_v{i}") for i in range(len(order))],
    )
    cond = [df[k].eqNullSafe(best[f"_k{i}"]) for i, k in enumerate(keys)]
    cond += [df[o].eqNullSafe(best[f"_v{i}"]) for i, o in enumerate(order)]
    return df.join(best, cond, "left_semi").select(*keys, *keep)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows (partial aggregation before the shuffle)."""
    return df.distinct()

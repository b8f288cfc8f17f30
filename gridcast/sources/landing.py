"""Read landing tables and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from gridcast.functions.dedupe import FILE_PATH, ROW_INDEX
from gridcast.sources.schemas import LANDING, schema_of


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


def conform(
    df: DataFrame,
    schema: StructType,
    required: Sequence[str] = (),
    keep_extra: Sequence[str] = (FILE_PATH, ROW_INDEX),
) -> DataFrame:
    """Select `schema`'s columns by name with their declared types.

    Absent optional columns become typed NULLs, absent required ones raise, NaN becomes NULL in
    floating columns, and hidden file-order columns listed in `keep_extra` are carried along.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"required columns missing: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{name}`").cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    cols += [F.col(c) for c in keep_extra if c in df.columns]
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str, name: str, with_file_order: bool = True) -> DataFrame:
    """Read one landing table from `folder` with its declared schema and file-order columns."""
    raw = spark.read.parquet(table_path(folder, name))
    if with_file_order:
        raw = raw.withColumns({FILE_PATH: F.col("_metadata.file_path"), ROW_INDEX: F.col("_metadata.row_index")})
    return conform(raw, schema_of(name), LANDING[name][1])

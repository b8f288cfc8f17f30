"""Table and column descriptions in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.sinks import TableStore


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_comments(
    spark: SparkSession, notes: DataFrame, database: str | None = None, name_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply table and column comments; one status row per note (`applied`, `skipped`, `error`).

    Table names are trimmed and lower-cased, then renamed through `name_map`. A NULL column is a
    table comment. Missing tables or columns and empty comments are skipped. The notes are a
    small, fixed-size table of descriptions, so they are read on the driver to issue DDL.
    """
    name_map = {k.lower(): v for k, v in (name_map or {}).items()}
    rows = notes.select(
        F.lower(F.trim("table_name")).alias("table_name"), "column_name", "comment"
    ).collect()
    existing = {t.name.lower() for t in spark.catalog.listTables(database)}
    columns: dict[str, set[str]] = {}
    out = []
    for r in rows:
        table = name_map.get(r["table_name"], r["table_name"])
        col, comment = r["column_name"], r["comment"]
        if table not in existing or not (comment or "").strip():
            out.append((r["table_name"], col, "skipped"))
            continue
        qualified = f"{database}.{table}" if database else table
        if table not in columns:
            columns[table] = {c.name.lower() for c in spark.catalog.listColumns(qualified)}
        if col is not None and col.lower() not in columns[table]:
            out.append((r["table_name"], col, "skipped"))
            continue
        try:
            if col is None:
                spark.sql(f"COMMENT ON TABLE {qualified} IS {_quote(comment)}")
            else:
                spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{col}` COMMENT {_quote(comment)}")
            out.append((r["table_name"], col, "applied"))
        except Exception:
            out.append((r["table_name"], col, "error"))
    return spark.createDataFrame(out, "table_name string, column_name string, status string")


def register_tables(store: TableStore, names: Iterable[str], database: str) -> None:
    """Make stored tables known to the catalog under `database`, at the place of their newest version.

    The catalog only points to the files: replacing an entry leaves them alone.
    """
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        parts = store.season_parts(name)
        if parts:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store.read(name).schema)
            spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet PARTITIONED BY (season) LOCATION {_quote(f'{store.root}/{name}')}")
            places = " ".join(f"PARTITION ({part}) LOCATION {_quote(path)}" for part, path in parts.items())
            spark.sql(f"ALTER TABLE {database}.{name} ADD {places}")
            continue
        spark.catalog.createTable(f"{database}.{name}", path=store.current_path(name), source="parquet")


def export_comments(spark: SparkSession, tables: list[str], database: str | None = None) -> DataFrame:
    """Stored table and column comments as `(table_name, column_name, comment)` rows."""
    out = []
    for t in tables:
        qualified = f"{database}.{t}" if database else t
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
        for r in desc:
            if r["col_name"] == "Comment" and r["data_type"]:
                out.append((t, None, r["data_type"]))
        for c in spark.catalog.listColumns(qualified):
            if c.description:
                out.append((t, c.name, c.description))
    return spark.createDataFrame(out, "table_name string, column_name string, comment string")

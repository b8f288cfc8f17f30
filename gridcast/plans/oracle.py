"""DuckDB statements that state what some of the standard runs return.

Each statement lives in `sql/<run name>.sql` and reads the landing tables as views named after
them. Tests run a statement and the Spark run over the same folder and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Run name -> DuckDB statement, for every `.sql` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

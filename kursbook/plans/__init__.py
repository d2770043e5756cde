"""Jobs over a folder of input tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """DuckDB statements that state independently what some jobs return.

    Each file in ``sql/`` is named after the job it describes; the income
    chain's statements live in ``income_sql``.  All read the input tables as
    views named after them.
    """
    from kursbook.plans.income_sql import income_sql

    files = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
    return {**files, **income_sql()}

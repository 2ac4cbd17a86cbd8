"""DuckDB statements that state what a report returns, one .sql file per report in ``sql/``.

They read views named after the raw tables (txn_raw, customer_master, ...) and use the same
default parameters as the report jobs. Tests run them next to the Spark jobs and compare.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Every report and job against its DuckDB statement, on the small and the odd table sets."""

import pytest

from salescope.plans import cleaning_job, import_job, incremental, reference_sql, reports
from tests.compare import diff, duckdb_connection, run_sql

JOBS = {
    "clean_sales": cleaning_job.clean_sales,
    "build_sales_star": cleaning_job.build_sales_star,
    "import_sales_csv": import_job.import_sales_csv,
    "clean_sales_incremental": incremental.clean_sales_incremental,
}
# Streaming jobs need their input landed as files first; they are checked elsewhere.
STREAMING = {"streaming_sales_ingest", "streaming_daily_market_revenue"}
NAMES = sorted(n for n in reference_sql.all_statements() if n not in STREAMING)


def _job(name):
    return JOBS.get(name) or getattr(reports, name)


def _check(spark, data_dir, name):
    df = _job(name)(spark, data_dir)
    rows = df.collect()
    columns, expected = run_sql(duckdb_connection(data_dir), reference_sql.statement(name))
    assert list(df.columns) == list(columns)
    problems = diff(rows, expected)
    assert not problems, "\n".join(problems)
    return rows


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", [n for n in NAMES if n != "clean_sales_incremental"])
def test_matches_sql_odd(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(_job(name)), name

"""Every report and job on empty tables, against its DuckDB statement."""

import uuid

import pytest

from salescope.plans import reference_sql
from salescope.schemas import TABLES
from salescope.sources.storage import shared_root
from tests.compare import diff, duckdb_connection, run_sql
from tests.test_reference_sql import NAMES, _job


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = f"{shared_root(spark)}/salescope-test/empty-{uuid.uuid4().hex}"
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables(spark, empty_dir, name):
    df = _job(name)(spark, empty_dir)
    rows = df.collect()
    local = empty_dir.removeprefix("file:")
    columns, expected = run_sql(duckdb_connection(local), reference_sql.statement(name))
    assert list(df.columns) == list(columns)
    problems = diff(rows, expected)
    assert not problems, "\n".join(problems)
